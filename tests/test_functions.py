"""Test column functions on hand-picked cases and fuzzed inputs."""

import csv
import io
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, transform

from petrilab.functions import csv_text, dates, draws, paths, scales, text, windows
from petrilab.sources.literals import create_literal_df
from tests import brute_force
from tests.support import collect_tuples


def evaluate(spark, function, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_tuples(df.select(function(col("value"))))]


def make_fuzz_inputs(fragments, count=2000, longest=12):
    """Generate random strings or bytes by concatenating the given edge-case fragments."""
    rng = random.Random(0)
    return [
        fragments[0][:0].join(rng.choices(fragments, k=rng.randint(0, longest)))
        for _ in range(count)
    ]


def test_decode_utf8_matches_python(spark):
    contents = make_fuzz_inputs(
        [bytes([byte]) for byte in b"A\x80\xbf\xc0\xc2\xe0\xa0\xed\xf0\x90\xf4\xff"]
    )
    replace_results = evaluate(
        spark, lambda c: text.decode_utf8(c, "replace"), contents, "binary"
    )
    assert replace_results == [content.decode(errors="replace") for content in contents]
    null_results = evaluate(
        spark, lambda c: text.decode_utf8(c, "null"), contents, "binary"
    )
    assert null_results == [brute_force.decode_utf8(content) for content in contents]


def test_decode_utf8_rejects_unknown_error_mode():
    with pytest.raises(ValueError, match="errors must be one of"):
        text.decode_utf8("content", errors="ignore")


def test_tokenization_and_word_counts_match_python(spark):
    texts = [None, *make_fuzz_inputs(list("aA ΣİIß_-'²٤瑠🧪\u0301\u00a0\n𐐀"))]
    expected = [brute_force.tokenize(value) for value in texts]
    assert evaluate(spark, text.words, texts) == expected
    word_counts = evaluate(
        spark, lambda value: text.word_counts(text.words(value)), texts
    )
    assert [[(c["word"], c["tf"]) for c in counts] for counts in word_counts] == [
        sorted(Counter(words).items()) for words in expected
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_splitting_round_trips_csv_writer_output(spark, ending):
    fields = make_fuzz_inputs(["a", " ", ",", '"', "\n", "\r\n", "\\", "é"], longest=4)
    records = [fields[start : start + 4] for start in range(0, len(fields), 4)]
    records.append(['"' * 200_000, "x," * 200_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(records)

    def parse_csv(value):
        return transform(
            csv_text.split_csv_records(value),
            lambda record: csv_text.split_csv_fields(record),
        )

    assert evaluate(spark, parse_csv, [buffer.getvalue()]) == [records]


def test_escaped_paths_are_safe_and_reversible(spark):
    fragments = [
        "a",
        "/",
        "_",
        ".",
        "~",
        "^",
        "!",
        "@",
        "%2F",
        "+",
        " ",
        ":",
        "\0",
        "é" * 30,
        "._COPYING_",
    ]
    names = sorted(set(make_fuzz_inputs(fragments, longest=6)))
    escaped = evaluate(spark, paths.escape_path, names)
    assert evaluate(spark, paths.unescape_path, escaped) == names
    assert all(evaluate(spark, paths.is_file_path, escaped))
    assert not any(
        segment[0] in "_." for path in escaped for segment in path.split("/")
    )
    folders = {
        path[:end] for path in escaped for end, char in enumerate(path) if char == "/"
    }
    assert not folders & set(escaped)


def test_extracts_path_components(spark):
    names = ["x.txt", "d/e/z.txt", "d/", "/a", ""]
    assert evaluate(spark, paths.base_name, names) == ["x.txt", "z.txt", "", "a", ""]
    assert evaluate(spark, paths.folder_name, names) == ["", "d/e/", "d/", "/", ""]
    assert evaluate(spark, paths.enclosing_folders, names[:2]) == [
        [""],
        ["", "d/", "d/e/"],
    ]


def test_scales_interpolate_and_clamp(spark):
    values = [2.0, 6.0, 10.0, None, -5.0, 99.0]
    low = lit(2)
    high = lit(10)
    colours = evaluate(
        spark, lambda v: scales.linear_colour(v, low, high), values, "double"
    )
    assert colours == ["#ffffb2", "#fead4c", "#e31a1c", None, "#ffffb2", "#e31a1c"]
    sizes = evaluate(
        spark, lambda v: scales.linear_size(v, low, high), values, "double"
    )
    assert sizes == [40, 220, 400, None, 40, 400]
    assert evaluate(
        spark, lambda v: scales.linear_size(v, low, low), [2.0], "double"
    ) == [40]


def test_date_range_returns_requested_number_of_periods(spark):
    ranges = evaluate(
        spark, lambda n: dates.date_range(lit(date(2016, 1, 1)), n), [365, 0, -1], "int"
    )
    assert (ranges[0][59], ranges[0][-1]) == (date(2016, 2, 29), date(2016, 12, 30))
    assert ranges[1:] == [[], []]


def test_hour_start_ignores_daylight_saving_time(spark):
    time_in_dst_gap = datetime(2020, 3, 8, 2, 59, 59, 999_999)
    starts = evaluate(spark, dates.hour_start, [time_in_dst_gap], "timestamp_ntz")
    assert starts == [datetime(2020, 3, 8, 2)]


def test_seeded_samples_match_distributions_regardless_of_partitioning(spark):
    columns = draws.seeded_normal("id", seed=1), draws.seeded_int(
        "id", low=-1, high=2, seed=1
    )
    samples = sorted(
        collect_tuples(spark.range(20_000, numPartitions=1).select("id", *columns))
    )
    assert samples == sorted(
        collect_tuples(spark.range(20_000).repartition(7).select("id", *columns))
    )
    _, normal_samples, int_samples = np.array(samples).T
    assert (normal_samples.mean(), normal_samples.std()) == pytest.approx(
        (0, 1), abs=0.03
    )
    assert Counter(int_samples) == pytest.approx(
        dict.fromkeys((-1, 0, 1), 20_000 / 3), rel=0.05
    )


def test_window_functions_handle_nulls(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, None, 10]
    df = create_literal_df(
        spark, [(0, *row) for row in enumerate(values)], "s int, i int, v int"
    )
    window_spec = Window.partitionBy("s").orderBy("i")
    window_fns = windows.running_sum, windows.trailing_mean, windows.rebased
    sums, means, growth = zip(
        *collect_tuples(df.select(*[fn("v", window_spec) for fn in window_fns]))
    )
    assert sums == (1, 3, 6, 10, 15, 21, 28, 36, 36, 46)
    assert means == (None,) * 6 + (4, 5, None, None)
    assert growth == (0, 1, 2, 3, 4, 5, 6, 7, None, 9)
