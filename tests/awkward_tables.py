"""Small edge-case versions of the lab's tables, with valid keys but otherwise dirty data.

All data is synthetic, and much of it is deliberately corrupted.
"""

import gzip
import json
import math
import random
import tarfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_tar, make_tar_gz

# Daylight saving time starts one day later in the test time zone.
START = datetime(2020, 3, 7, 2, 30)
BOM = b"\xef\xbb\xbf"
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
COUNTIES = [f"0{state}00{county}" for state in range(1, 7) for county in range(1, 6)]
INVALID_REGION_IDS = ["", " 01001", "S1", "s1", "99999", None]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "article_archives": _make_archives(),
        "articles": _make_articles(rng),
        "stored_objects": [
            (*key, START, content) for key, content in _make_objects().items()
        ],
        "object_requests": _make_requests(rng),
        "map_downloads": [
            (url, START, content) for url, content in _make_downloads().items()
        ],
        "region_shapes": _make_regions(rng),
        "unemployment_rates": _make_unemployment(rng),
        "case_reports": _make_case_reports(rng),
        "cars": _make_cars(rng),
        "crash_rates": _make_crash_rates(rng),
        "daily_changes": _make_daily_changes(rng),
        "walks": _make_walks(rng),
        "embeddings": _make_embeddings(rng),
        "events": _make_events(rng),
        "customer": [
            (key, "c", [0, 1, 2, 9, None][key % 5], 0.0, "s") for key in range(10)
        ],
        "nation": [(0, "NORTH", 0), (1, None, 0), (2, "NORTH", 0), (3, "SILENT", 0)],
    }


def write(tables: dict[str, list[tuple]], reference_root: str, output_dir: Path) -> str:
    """Write each table as Parquet, using the schema of its counterpart in ``reference_root``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{reference_root}/{name}.parquet").remove_metadata()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _maybe_replace(rng: random.Random, value: object, *replacements: object) -> object:
    return rng.choice(replacements or (None,)) if rng.random() < 0.1 else value


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate some rows once, and add skew by repeating one row to fill a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _make_paper(
    paper_id: object, text: object = "Virus virus HOST cell", **fields: object
) -> bytes:
    body = [
        {"section": "a", "text": text},
        {"text": None},
        None,
        {"text": "Straße, cell"},
    ]
    return json.dumps(
        {"paper_id": paper_id, "title": "T", "body": body, **fields}
    ).encode()


def _make_archives() -> list[tuple]:
    mixed_archive = make_tar_gz(
        ("d/", None, tarfile.DIRTYPE),
        ("d/1.json", _make_paper("p1", authors=["a", None])),
        ("d/1.json", _make_paper("p1", "later in the archive")),
        ("soft.json", None, tarfile.SYMTYPE),
        ("hard.json", None, tarfile.LNKTYPE),
        ("pipe", None, tarfile.FIFOTYPE),
        ("d/empty.json", b""),
        ("d/" + "é" * 200 + ".json", _make_paper("p2", extra={"k": 1})),
        ("notes.txt", _make_paper("p3")),
        ("upper.JSON", _make_paper("p4")),
    )
    malformed = [
        _make_paper(5),
        _make_paper(""),
        _make_paper(None),
        _make_paper("p5", 1),
        _make_paper("p6", authors="x"),
    ]
    malformed += [
        _make_paper("p7") + b" trailing",
        _make_paper("p8")[:-1],
        b"[%s]" % _make_paper("p9"),
    ]
    malformed += [
        _make_paper("p10", authors=[1]),
        _make_paper("p11", body=None, title=None),
        b"null",
    ]
    plain_tar = make_tar(("a.json", _make_paper("p12")), ("b.json", _make_paper("p13")))
    archives = {
        "2020/mixed.tar.gz": mixed_archive,
        "2020/mixed copy+%20.tar.gz": mixed_archive,
        "2020": make_tar_gz(("x.json", _make_paper("p2", "a microsecond newer"))),
        "_hidden/.é:1.tar.gz": make_tar_gz(
            *[(f"{i}.json", text) for i, text in enumerate(malformed)]
        ),
        "/latin//one": make_tar_gz(
            ("a.json", _make_paper("P1")), ("b.json", b'{"paper_id": "caf\xe9"}')
        ),
        "no entries": make_tar_gz(),
        "zero bytes": b"",
        "error page": b"<html>Not found</html>",
        "cut": mixed_archive[: len(mixed_archive) // 2],
        "cut trailer": mixed_archive[:-3],
        "bad checksum": mixed_archive[:-8] + b"\0\0\0\0" + mixed_archive[-4:],
        "not gzip": plain_tar,
        "not tar": gzip.compress(b"plain text" * 100),
        "two members": gzip.compress(plain_tar[:700]) + gzip.compress(plain_tar[700:]),
    }
    offsets = {"2020": timedelta(microseconds=1)}
    return [
        (path, START + offsets.get(path, timedelta()), data)
        for path, data in archives.items()
    ]


def _make_articles(rng: random.Random) -> list[tuple]:
    subject_words = {
        "virology": "virus capsid host strain spike",
        "Virology": "Straße ÉCOLE naïve µm ٤٢ 瑠禾",
        "": "model rate curve fit peak",
    }
    bodies = [
        None,
        "",
        " \t—…",
        "only",
        "a_b a-b a’b e\u0301 x² ½ 🧪 A\u00a0B",
        "same words here",
    ]
    bodies += ["HERE words same", "long " * 3000 + "tail"]
    metadata = [
        None,
        "",
        "{}",
        "null",
        '"text"',
        '[{"license": "x"}]',
        '{"license": "cc\\u00e9", "pages": 3, "authors": [{"name": "A"}, null, {"lab": "L"}]}',
        '{"license": null, "authors": [], "Pages": "x", "more": {"deep": [[1.5, true]]}}',
        '{"license": 1}',
        '{"pages": "3"}',
        '{"pages": 3.5}',
        '{"pages": true}',
        '{"authors": [{"name": "A", "lab": 2}]}',
        '{"authors": {"name": "A"}}',
        '{"license": "a", "license": "b", "x": 1, "x": [null]}',
        '{"license": "x"} {}',
        '{"license": "x"',
        "{'license': 'x'}",
        '{"score": NaN}',
    ]
    rows = []
    for i in range(90):
        subject = rng.choice(list(subject_words))
        words = rng.choices(
            f"{subject_words[subject]} the of rare{i}".split(), k=rng.randint(3, 30)
        )
        body = bodies[i] if i < len(bodies) else " ".join(words)
        body = "one text under many ids" if i >= 60 else body
        published = _maybe_replace(
            rng, date(2019, rng.choice([1, 2, 3, 6, 12]), rng.randint(1, 28))
        )
        labels = _maybe_replace(
            rng, subject, None, "other", "virology"
        ), _maybe_replace(rng, subject)
        metadata_json = metadata[i % len(metadata)]
        rows.append(
            (
                3 * i - 20,
                _maybe_replace(rng, "J"),
                published,
                "T",
                body,
                metadata_json,
                *labels,
            )
        )
    return rows


def _make_objects() -> dict[tuple[str, str], bytes]:
    header = b"county_id,report_date,cases,positivity,note"
    records = [
        b"01001,2020-03-02,5,1.5, padded ",
        b'"01002","2020-03-03","-7","12","a, ""quoted""\r\nline\nbreak"',
        b',,,,""',
        b"",
        b"  ",
        b"01003,2020-02-30,1,1,x",
        b"01003,2020-3-2,1,1,x",
        b"01003,2020-03-02,2147483648,1,x",
        b"01003,2020-03-02, 1,1,x",
        b"01003,2020-03-02,1,NaN,x",
        b"01003,2020-03-02,1,4f,x",
        b"01003,2020-03-02,1,1",
        b"01003,2020-03-02,1,1,x,",
        b'#1003,2020-03-02,1,1,5" pipe\\',
    ]
    gzipped_log = gzip.compress(BOM + b"one\r\ntwo\rthree\n\n\xff\xe2\x82\nlast")
    names = [
        "a",
        "a/b",
        "a/b/",
        "/lead",
        "x//y",
        "..",
        "../up",
        "",
        "_SUCCESS",
        ".keep",
        "A",
    ]
    names += ["nul\0", "c:d/e:f", "100%+ é#?", "[g]*{h}", "k=v/w", "long/" + "é" * 200]
    files = {name: name.encode() for name in names} | {
        f"{name}.txt": b"x\n" for name in names
    }
    files |= {
        "reports": b"file",
        "reports/": b"",
        "reports/2020/county-1.csv": BOM + b"\r\n".join([b"", header, *records, b""]),
        "reports/county-2.csv": b"\n".join(
            [header, *records[:3], records[0] + b"\r", records[0]]
        ),
        "reports-old/County-3.csv": header
        + b'\n01001,2020-03-02,5,1.5,"never closed\nend',
        "_tmp/county-" + "x" * 300 + ".csv": b'n,,"a,b",n\n1,,1.5,x\n-2,,2,1\n',
        "county-dir/latin.csv": header + b"\n01001,,,,caf\xe9\n",
        "county-empty.csv": b"",
        "header.csv": header,
        "skipped.CSV": header + b"\n1,,,,",
        "lines.txt": BOM
        + b"one\r\ntwo\rthree\n\n \xc2\x85\x0b\xe2\x80\xa8 \n\xff\xed\xa0\x80\r",
        "mark.txt": BOM,
        "empty.txt": b"",
        "blank.txt": b"\n",
        "skipped.TXT": b"x",
        "one.log.gz": gzipped_log,
        "_two.log.gz": gzip.compress(b"caf\xc3")
        + gzip.compress(b"\xa9\r")
        + gzip.compress(b"\nx"),
        "cut.log.gz": gzipped_log[:-2],
        "garbage.log.gz": gzipped_log + b"more",
        "blank.log.gz": gzip.compress(b"\n"),
        "nothing.log.gz": gzip.compress(b""),
        "zero.log.gz": b"",
        "county-.json": b'{\n"dataset": "d\\n", "version": 2, "tags": ["a", "a", null],\n"x": 1}',
        "nested.json": b'{"publisher": {"name": "n", "state": null}, "tags": []}',
        "typed.json": b'{"publisher": {"name": 5}}',
        "tags.json": b'{"tags": "a"}',
        "latin.json": b'{"dataset": "caf\xe9"}',
        ".empty.json": b"",
    }
    other_keys = [
        ("007", "lines.txt"),
        ("b/c", "d.txt"),
        ("b", "c/d.txt"),
        ("_b", "x"),
        ("", "x.txt"),
    ]
    other_keys += [("é %2F+", "last")]
    return {("main", key): data for key, data in files.items()} | dict.fromkeys(
        other_keys, b"other"
    )


def _make_requests(rng: random.Random) -> list[tuple]:
    keys = (
        ["hot"] * 20
        + ["a", "A", "a/b", "lines.txt", "", None]
        + [f"k{n}" for n in range(40)]
    )
    rows = [(0, START, "remove", "é %2F+", "last", None, None)]
    for request_id in range(1, 300):
        verb = rng.choice(
            ["put", "add", "add", "add", "remove", "remove", "PUT", "stat"]
        )
        path = _maybe_replace(
            rng, f"{rng.choice(['', '/in/'])}{rng.choice(keys)}", None, "dir/", ""
        )
        content = _maybe_replace(rng, b"x" * rng.randint(0, 30), None, b"a")
        requested_at = START + timedelta(minutes=rng.randint(-20, 20))
        bucket = rng.choice(["main", "main", "new"])
        rows.append(
            (request_id, requested_at, verb, bucket, rng.choice(keys), path, content)
        )
    return _with_duplicates(rng, rows[::-1])


def _make_downloads() -> dict[str, bytes | None]:
    ring = [[0, 0.5], [1e-7, -170.12345678901234], [1, 1, 9], [0, 0.5]]
    features = [
        {
            "id": "AA",
            "properties": {"name": "Ä", "rank": 1, "more": [1]},
            "geometry": None,
        },
        {
            "id": "BB",
            "properties": None,
            "geometry": {"type": "Polygon", "coordinates": [ring] * 2},
        },
        {
            "id": "CC",
            "geometry": {"coordinates": [[ring], [ring]], "type": "MultiPolygon"},
        },
        {
            "id": "CC",
            "properties": {},
            "geometry": {"type": "Point", "coordinates": [1, 2]},
        },
        {"id": "DD", "properties": {"name": None, "rank": None}},
        {"id": ""},
        {"geometry": {"type": "Polygon", "coordinates": []}},
    ]
    shapes = json.dumps(
        {"features": features, "type": "FeatureCollection"}, indent=1
    ).encode()
    rates = (
        b"State,Unemployment\nAA,4\nBB,6\nDD,3\nAA,2\nCC,9\nZZ,10\n CC,5\n,99\nDD,\n"
    )
    file_pairs = [
        (shapes, rates),
        (
            shapes,
            BOM
            + b'Unemployment,Basis,"State"\r\n5,x,AA\r\n\r\n5.0,"y,z",BB\r\ninf,x,CC',
        ),
        (shapes, b"State,Unemployment\n"),
        (shapes, b"State,Rate\nAA,1\n"),
        (shapes, rates + b"R\xe9st,1\n"),
        (shapes, b""),
        (shapes, None),
        (shapes[:-2], rates),
        (shapes + b"]", rates),
        (shapes.replace(b"\\u00c4", b"\xc4"), rates),
        (shapes.replace(b"FeatureCollection", b"Topology"), rates),
        (b'{"type": "FeatureCollection", "features": []}', rates),
        (b"", rates),
        (None, rates),
    ]
    downloads = {
        "https://maps.example/alone/shapes.json": shapes,
        "other shapes.json": shapes,
    }
    for i, files in enumerate(file_pairs):
        for name, content in zip(("shapes.json", "rates.csv"), files):
            downloads[f"https://maps.example:8443/_m%20{i}+/{name}"] = content
    return downloads


def _make_regions(rng: random.Random) -> list[tuple]:
    def make_rectangle(x: int, y: int) -> dict:
        ring = [[x, y], [x + 1, y], [x + 1, y + 2], [x, y + 2], [x, y]]
        return {"type": "Polygon", "coordinates": json.dumps([ring])}

    rows = [
        (f"S{n}", "state", "State", f"S{n}", 10_000, make_rectangle(n, 0))
        for n in range(1, 7)
    ]
    for county in [*COUNTIES, "07001"]:
        population = _maybe_replace(rng, rng.choice([1000, 2000, 70_001]), None, 0, -5)
        shape = _maybe_replace(rng, make_rectangle(int(county[1]), int(county[-1])))
        state = _maybe_replace(rng, f"S{county[1]}")
        rows.append(
            (county, "county", _maybe_replace(rng, "County"), state, population, shape)
        )
    return rows


def _make_unemployment(rng: random.Random) -> list[tuple]:
    return [
        (
            line_number,
            rng.choice([*COUNTIES, *INVALID_REGION_IDS, *["01001"] * 15]),
            _maybe_replace(rng, date(2020, rng.choice([1, 2, 4]), 1)),
            _maybe_replace(rng, rng.randint(10, 150) / 10, *NON_FINITE_VALUES),
        )
        for line_number in rng.sample(range(-100, 1000), 400)
    ]


def _make_case_reports(rng: random.Random) -> list[tuple]:
    versions = {}
    for _ in range(900):
        key = rng.randint(-50, 700), START + timedelta(
            days=rng.choice([0, 1, 1, 9, 54, 55, 70])
        )
        report_date = START.date() + timedelta(
            days=rng.choice([*range(-5, 14), *range(30, 40)])
        )
        versions[key] = (
            _maybe_replace(rng, report_date),
            _maybe_replace(
                rng, rng.choice(COUNTIES + ["01001"] * 12), *INVALID_REGION_IDS
            ),
            _maybe_replace(rng, rng.choice([1, 1, 1, 2, 3, -4, rng.randint(10, 150)])),
            _maybe_replace(
                rng, rng.choice(["0-17", "18-44", "45-64", "65+"]), None, "", "65+ "
            ),
            _maybe_replace(rng, rng.randint(1, 30), None, 0, 2**31 - 1),
            _maybe_replace(rng, rng.randint(0, 12), None, -9, -40),
            _maybe_replace(rng, rng.randint(0, 2)),
            _maybe_replace(
                rng, rng.randint(-8, 8) / 8, *NON_FINITE_VALUES, 180.0, -180.5
            ),
            _maybe_replace(
                rng, rng.choice([0.0, rng.uniform(-2, 2)]), *NON_FINITE_VALUES, -90.0
            ),
            _maybe_replace(rng, None, 'a "remark"\nin two lines'),
        )
    versions[1, datetime(2020, 5, 1)] = versions[key]
    return _with_duplicates(rng, [(*key, *values) for key, values in versions.items()])


def _make_cars(rng: random.Random) -> list[tuple]:
    rows = []
    for car_id in rng.sample(range(-200, 1000), 400):
        size = rng.randrange(3)
        origin = _maybe_replace(rng, ["east", "East", ""][size])
        weight = 2000 + 600 * size + rng.randint(0, 900)
        measures = [weight / 12 + rng.gauss(0, 20), weight / 25 + rng.gauss(0, 9)]
        measures += [rng.gauss(15, 2), 50 - weight / 120 + rng.gauss(0, 2)]
        size, power, acceleration, mpg = (
            _maybe_replace(rng, m, *NON_FINITE_VALUES) for m in measures
        )
        model = rng.choice(["hot", "hot", "Hot", "hot ", "", None, f"rare {car_id}"])
        year = _maybe_replace(rng, rng.randint(2000, 2010))
        rows.append(
            (
                car_id,
                model,
                origin,
                year,
                size,
                power,
                _maybe_replace(rng, weight),
                acceleration,
                mpg,
            )
        )
    return rows


def _make_crash_rates(rng: random.Random) -> list[tuple]:
    rows = [
        (-1, "single", 3.0, None),
        (-2, "none", None, 1.0),
        (-3, "none", math.nan, None),
    ]
    rows += [
        (-4, "flat", 0.0, 0.0),
        (-5, "flat", -0.0, 0.0),
        (-6, "also none", math.inf, 2.0),
    ]
    for record_id in range(400):
        state = rng.choice(["AA", "AA", "aa", "AA ", "", "BB", None])
        rates = (
            _maybe_replace(rng, rng.randint(-5, 60) / 2, *NON_FINITE_VALUES)
            for _ in range(2)
        )
        rows.append((record_id, state, *rates))
    return rows


def _make_daily_changes(rng: random.Random) -> list[tuple]:
    rows = []
    for series_id, n_days in ((1, 120), (-2, 20), (3, 6), (4, 1)):
        for day in rng.sample(range(-10, 400), n_days):
            n_changes = _maybe_replace(rng, 4, 0, 2, 6)
            changes = [
                _maybe_replace(rng, rng.gauss(0, 1), *NON_FINITE_VALUES)
                for _ in range(n_changes)
            ]
            rows.append((series_id, day, _maybe_replace(rng, changes)))
    return _with_duplicates(rng, rows)


def _make_walks(rng: random.Random) -> list[tuple]:
    def make_steps(n: int) -> list:
        return [_maybe_replace(rng, rng.randint(-1, 1)) for _ in range(n)]

    rows = [(-7, None), (-6, []), (-5, [None]), (-4, make_steps(500))]
    return rows + [(walk_id, make_steps(5)) for walk_id in rng.sample(range(1000), 40)]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    def make_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(64)]

    duplicate_vector = make_vector()
    vector_to_negate = make_vector()
    rows = [
        (make_vector(), _maybe_replace(rng, rng.randrange(3))) for _ in range(300)
    ] + [(duplicate_vector, 5)] * 150
    rows += [
        (vector_to_negate, 6),
        ([-x for x in vector_to_negate], 6),
        ([1e30 * x for x in make_vector()], -1),
    ]
    invalid_vectors = [None, [], [0.0] * 64, make_vector()[1:], make_vector() + [1.0]]
    rows += [
        (vector, 7)
        for vector in invalid_vectors
        + [[x, *make_vector()[1:]] for x in NON_FINITE_VALUES]
    ]
    return [
        (vec_id, *row)
        for vec_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _make_events(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(150):
        event_time = _maybe_replace(rng, START + timedelta(hours=rng.randint(0, 600)))
        rows.append(
            (
                i // 2,
                event_time,
                _maybe_replace(rng, rng.randrange(12)),
                "view",
                1.0,
                "{}",
            )
        )
    return _with_duplicates(rng, rows)
