"""Test file-based jobs: error reporting, saved outputs and rerun behaviour.

The corrupt archives and documents used here are synthetic test data.
"""

import gzip
import json
import os
from datetime import datetime

import numpy as np
import pytest

from petrilab.filesystem import ExecutorFileSystem
from petrilab.models.scoring import DenseNetwork
from petrilab.plans.epidemic import questions, refresh, upstream
from petrilab.plans.figures import maps
from petrilab.plans.literature import corpus
from petrilab.plans.modelling.vectors import score_embeddings
from petrilab.plans.storage import readers
from petrilab.sources.collection import DatasetCatalog
from petrilab.sources.files import FileTree
from petrilab.sources.literals import create_literal_df
from tests.support import assert_rows, make_tar_gz, collect_tuples, write_files


def make_paper(paper_id, text):
    return json.dumps({"paper_id": paper_id, "body": [{"text": text}]}).encode()


def make_report_lines(*reports):
    lines = [
        json.dumps(
            {"report_id": key, "issued_at": f"2020-05-0{day}T00:00:00", "cases": cases}
        )
        for key, day, cases in reports
    ]
    return "\n".join(lines).encode()


@pytest.fixture
def results(spark, tmp_path):
    return DatasetCatalog(spark, tmp_path / "results")


@pytest.fixture
def archives(spark, tmp_path):
    files = {
        "a-newer.tar.gz": make_tar_gz(
            ("1.json", make_paper("p", "new " * 5)), ("2.json", make_paper(None, ""))
        ),
        "b-older.tar.gz": make_tar_gz(
            ("1.json", make_paper("p", "old")), ("2.json", b"{"), ("3.json", b"\xff")
        ),
        "empty.tar.gz": b"",
    }
    folder = write_files(tmp_path / "archivés 100%", files)
    os.utime(f"{folder}/b-older.tar.gz", (0, 1_000_000))
    return FileTree(spark, folder)


def test_ingest_keeps_latest_paper_and_reports_invalid_records(archives, results):
    for _ in range(2):
        papers_df = corpus.ingest_corpus(archives, results.root)
        assert_rows(papers_df, [("p", "a-newer.tar.gz", None, 0, "new " * 5, 2)])
    corpus.archive_heads(archives, results.root)
    assert_rows(
        results.load("corpus_problems"),
        [
            ("a-newer.tar.gz", 1, "2.json", "no paper_id"),
            ("b-older.tar.gz", 1, "2.json", "not JSON of the expected layout"),
            ("b-older.tar.gz", 2, "3.json", "not UTF-8"),
            ("empty.tar.gz", -1, None, "damaged archive: the file is empty"),
        ],
    )


def test_unpacking_and_previewing_report_bad_archives(archives, results):
    unpacked_df = corpus.unpack_corpus(archives, results.root).select(
        "status", "n_files"
    )
    assert_rows(unpacked_df, [("ok", 2), ("not_utf8", None), ("damaged", None)])
    assert ("b-older.tar.gz", "3.json is not UTF-8") in collect_tuples(
        results.load("unpacking_problems")
    )
    assert corpus.archive_heads(archives, results.root, n=2).count() == 4
    assert_rows(
        results.load("preview_problems").select("archive_path"), [("empty.tar.gz",)]
    )


def test_corpus_vectors_are_saved(archives, results):
    vectors_df = corpus.learn_corpus_vectors(archives, results.root)
    assert_rows(vectors_df, [("new", 5, results.load("word_vectors").first().vector)])


def test_map_jobs_preserve_geometry_and_report_invalid_maps(spark, tmp_path, results):
    polygon = {"type": "Polygon", "coordinates": [[[0, 0], [1, 1]]]}
    features = [
        {"id": state, "geometry": polygon} for state in ("AA", "BB", "CC", "DD")
    ]
    shapes = json.dumps({"type": "FeatureCollection", "features": features}).encode()
    rates = b"State,Unemployment\nAA,4\nBB,6\nAA,2\nCC,10\nZZ,8\n"
    files = {"m/shapes.json": shapes, "m/rates.csv": rates, "lone/shapes.json": shapes}
    files |= {"bad/shapes.json": b"{}", "bad/rates.csv": b"State,Rate\n"}
    tree = FileTree(spark, write_files(tmp_path / "maps", files))

    colours_df = maps.colour_downloaded_maps(tree, results.root).select(
        "feature_id", "colour"
    )
    assert_rows(
        colours_df,
        [("AA", "#ffffb2"), ("BB", "#fead4c"), ("CC", "#e31a1c"), ("DD", None)],
    )
    assert results.load("state_maps").first().polygons == [polygon["coordinates"]]
    assert_rows(
        results.load("unusable_maps"),
        [
            ("lone/", "rates.csv", "missing"),
            ("bad/", "shapes.json", "not a feature collection"),
            ("bad/", "rates.csv", "no header with State and Unemployment"),
        ],
    )
    assert_rows(
        maps.read_geojson(tree, results.root),
        [
            (path, i, state, None, None, "Polygon", [[[[0.0, 0.0], [1.0, 1.0]]]])
            for path in ("m/shapes.json", "lone/shapes.json")
            for i, state in enumerate(("AA", "BB", "CC", "DD"))
        ],
    )
    assert_rows(
        results.load("invalid_shapes"),
        [("bad/shapes.json", "not a feature collection")],
    )


def test_builds_styled_map_layers_from_urls(spark, tmp_path, results):
    point = {"type": "Point", "coordinates": [1.25, 2]}
    features = [
        {"id": "AA", "properties": {"rank": 1, "name": None}, "geometry": point},
        {"id": 7},
    ]
    shapes, empty_shapes = (
        json.dumps({"type": "FeatureCollection", "features": x}).encode()
        for x in (features, [])
    )
    rates = b"State,Unemployment\nAA,4\nZZ,10\n"
    contents_by_map = {
        "m": (shapes, rates),
        "bare": (empty_shapes, rates),
        "bad": (shapes, b""),
        "cut": (b"", None),
    }
    files = {
        f"{name}/{file}": content
        for name, contents in contents_by_map.items()
        for file, content in zip(("shapes.json", "rates.csv"), contents)
    }
    web_root = write_files(
        tmp_path / "web", {x: data for x, data in files.items() if data is not None}
    )
    urls = [
        (f"file:{web_root}/{path}",) for path in [*files, "lone/rates.csv", "other.txt"]
    ]
    DatasetCatalog(spark, tmp_path).publish(
        "map_downloads", create_literal_df(spark, urls, "url string")
    )

    outcomes = {
        "m": ("ok", 4.0, 10.0, ["#ffffb2", None]),
        "bare": ("ok", 4.0, 10.0, []),
        "bad": ("invalid", None, None, None),
        **dict.fromkeys(["cut", "lone"], ("unreachable", None, None, None)),
    }
    expected = [
        (f"file:{web_root}/{name}/", *outcome) for name, outcome in outcomes.items()
    ]
    assert_rows(maps.map_layers(spark, str(tmp_path), results.root), expected)
    assert results.load("layer_problems").count() == 5

    layer_path = results.load("map_layers").filter("size(colours) = 2").first().layer
    style = {
        "color": "black",
        "fillOpacity": 0.8,
        "dashArray": "5, 5",
        "fillColor": None,
    }
    filled_properties = {
        "rank": 1,
        "name": None,
        "style": style | {"fillColor": "#ffffb2"},
    }
    assert json.loads(ExecutorFileSystem().read(layer_path))["features"] == [
        {
            "type": "Feature",
            "id": "AA",
            "properties": filled_properties,
            "geometry": point,
        },
        {"type": "Feature", "id": 7, "properties": {"style": style}, "geometry": None},
    ]


def test_fetched_texts_are_saved_with_their_status(spark, tmp_path, results):
    write_files(tmp_path, {"text": "é\r\n".encode(), "latin": b"\xe9", "empty": b""})
    urls = [
        (name, (tmp_path / name).as_uri())
        for name in ("text", "latin", "empty", "gone")
    ]
    readers.fetch_texts(
        create_literal_df(spark, urls, "url string, at string"), results.root, "at"
    )
    assert_rows(
        results.load("fetched_texts").selectExpr("* EXCEPT (error)", "error IS NULL"),
        [
            ("text", "ok", 4, "é\r\n", True),
            ("latin", "not_utf8", 1, None, False),
            ("empty", "ok", 0, "", True),
            ("gone", "unreachable", None, None, False),
        ],
    )


def test_describe_datasets_profiles_each_column(spark, tmp_path):
    root = write_files(
        tmp_path, {"a.csv": b"x,y\n1,\n1,b\n", "b.json": b'{"z": 1}\n{"z": 2}\n'}
    )
    expected = [("a", "x", 2, 0, 1), ("a", "y", 2, 1, 1), ("b", "z", 2, 0, 2)]
    assert_rows(readers.describe_datasets(spark, root), expected)


def test_embeddings_are_scored_with_saved_weights(spark, tmp_path):
    network = DenseNetwork([np.eye(64)[:, :2]], [np.zeros(2)])
    root = write_files(tmp_path, {"weights.npz": network.to_bytes()})
    rows = [(1, [0.0, 2.0] + [9.0] * 62), (2, [1.0])]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    DatasetCatalog(spark, root).publish("embeddings", embeddings_df)
    scored_df = score_embeddings(spark, root, f"{root}/weights.npz")
    assert_rows(scored_df, [(1, 1, 1 / (1 + np.exp(-2))), (2, None, None)])


def test_refresh_preserves_data_on_failure_and_drops_stale_rows_on_success(
    spark, sample, awkward, tmp_path, results
):
    initial_ids = collect_tuples(
        refresh.refresh_case_reports(spark, sample, results.root).select("report_id")
    )
    corrupt_root = write_files(
        tmp_path / "broken", {"case_reports.parquet": b"not Parquet"}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        refresh.refresh_case_reports(spark, corrupt_root, results.root)
    assert_rows(
        questions.ask(spark, results.root, "SELECT report_id FROM current_reports"),
        initial_ids,
    )
    from_scratch = collect_tuples(refresh.refresh_case_reports(spark, awkward))
    assert_rows(
        refresh.refresh_case_reports(spark, awkward, results.root), from_scratch
    )


def test_upstream_update_tolerates_outages_and_skips_unchanged_datasets(
    spark, tmp_path, results
):
    upstream_dir = tmp_path / "outside"
    config_catalog = DatasetCatalog(spark, tmp_path / "settings")
    files = {
        "a.tar.gz": make_tar_gz(("1.json", make_paper("p", "x"))),
        "one.jsonl": make_report_lines((1, 1, 5)),
    }
    write_files(
        upstream_dir,
        files | {"two.jsonl": make_report_lines((1, 2, 6), (2, 1, 7)) + b"\n{cut"},
    )

    def run_update(*names):
        sources = [
            (
                (upstream_dir / name).as_uri(),
                "papers" if ".tar" in name else "current_reports",
                datetime.min,
            )
            for name in names
        ]
        schema = "url string, dataset string, released_at timestamp_ntz"
        config_catalog.publish(
            "upstream_sources", create_literal_df(spark, sources, schema)
        )
        return upstream.update_from_upstream(spark, config_catalog.root, results.root)

    def load_cases():
        return results.load("upstream_reports").select("report_id", "cases")

    first_run_df = run_update("a.tar.gz", "one.jsonl", "two.jsonl")
    assert_rows(
        first_run_df, [("papers", 1, 0, True, 1), ("current_reports", 2, 0, True, 2)]
    )
    assert_rows(load_cases(), [(1, 6), (2, 7)])
    assert_rows(results.load("upstream_problems").select("position"), [(2,)])

    (upstream_dir / "a.tar.gz").unlink()
    write_files(upstream_dir, {"one.jsonl": make_report_lines((1, 3, 8))})
    second_run_df = run_update("a.tar.gz", "one.jsonl", "two.jsonl")
    assert_rows(
        second_run_df, [("papers", 1, 1, False, 1), ("current_reports", 2, 0, True, 2)]
    )
    assert_rows(load_cases(), [(1, 8), (2, 7)])

    run_update("a.tar.gz", "one.jsonl")
    assert_rows(load_cases(), [(1, 8)])
