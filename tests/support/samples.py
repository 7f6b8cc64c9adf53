"""Sample test data. All tokens, addresses and corrupted files here are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from credlens.execution.frames import create_literal_df
from credlens.schemas import SCHEMAS

NOON = datetime(2023, 4, 1, 12, tzinfo=UTC)

# Synthetic device files, mostly malformed, with the expected rejection reason (None if valid).
FILE_PARSE_CASES = [
    (b'{"id": 1}', None),
    (b' \r\n\t{"id": -0}\r\n ', None),
    (b'{"id": " +007 ", "timestamp": "2020-3-1"}', None),
    (b'{"id": -9223372036854775808, "timestamp": "0001-01-01"}', None),
    (b'{"id": "9223372036854775807", "timestamp": "1582-10-10"}', None),
    (b'{"id": "' + b"0" * 40 + b'5", "timestamp": "2020-02-30"}', None),
    (b'{"id": null, "id": 2, "passwords": 5, "passwords": ["a"]}', None),
    (b'{"id": 2, "services": ["a"], "services": "b", "services": null}', None),
    (b'{"\\u0069d": 3, "ID": "x", "Passwords": 1, "x": {"id": [], "id": 4}}', None),
    (
        b'{"id": 4, "country": {"b": [1], "a": null}, "keyboard": true, "device_ip_addr": 1.5}',
        None,
    ),
    (
        b'{"id": 5, "usernames": [7, null, "", false, ["\\""], "\\ud83d\\ude42\\u0000\\/"]}',
        None,
    ),
    (
        b'{"id": 6, "rejected": "x", "_corrupt_record": 1, "": 2, "timestamp": 20200101}',
        None,
    ),
    (
        b'{"id": 7, "timestamp": "2020-01-01\\n", "country": "\\"]}", "passwords": []}',
        None,
    ),
    (b'{"id": 1, "country": "\xe9"}', "encoding"),
    (b'{"id": 1, "country": "\xed\xa0\x80"}', "encoding"),
    (b'{"id": 1, "country": "\xc0\x80"}', "encoding"),
    ('{"id": 1}'.encode("utf-16"), "encoding"),
    ('{"id": 1}'.encode("utf-16-le"), "json"),
    (b"", "json"),
    (b" \n", "json"),
    (b'\xef\xbb\xbf{"id": 1}', "json"),
    (b"{'id': 1}", "json"),
    (b'{"id": 1,}', "json"),
    (b'{"id": 1, "passwords": ["a",]}', "json"),
    (b'{"id": 1, "passwords": 5, "x": [1,,2]}', "json"),
    (b'{"id": 1} x', "json"),
    (b'{"id": 1}{"id": 2}', "json"),
    (b'{"id": 1},{"id": 2}', "json"),
    (b'{"id": 1}]', "json"),
    (b'{"id": 1}]}', "json"),
    (b'{"id": 1}], "x": [1', "json"),
    (b'{"id": 1}\x00', "json"),
    (b'{"id": 1}\x0c', "json"),
    (b'[{"id": 1}]', "json"),
    (b"[]", "json"),
    (b"null", "json"),
    (b'""', "json"),
    (b"12", "json"),
    (b'{"id": 01}', "json"),
    (b'{"id": +1}', "json"),
    (b'{"id": 1, "x": NaN}', "json"),
    (b'{"id": 1, "x": "\t"}', "json"),
    (b'{"id": 1, "x": "\\q"}', "json"),
    (b'{"id": 1 /* note */}', "json"),
    (b'{"id": 1, "passwords": ["a', "json"),
    (b"{}", "id"),
    (b'{"id": 1, "id": null}', "id"),
    (b'{"id": true, "passwords": 5}', "id"),
    (b'{"id": 1.0}', "id"),
    (b'{"id": 1e3}', "id"),
    (b'{"id": [1]}', "id"),
    (b'{"id": "1_0"}', "id"),
    (b'{"id": "1\\n"}', "id"),
    (b'{"id": "\\u0661"}', "id"),
    (b'{"id": 9223372036854775808}', "id"),
    (b'{"id": ' + b"9" * 2000 + b"}", "id"),
    (b'{"x": {"id": 1}}', "id"),
    (b'{"id": 1, "passwords": ""}', "list"),
    (b'{"id": 1, "domain_names": "[]"}', "list"),
    (b'{"id": 1, "services": {"a": ["b"]}}', "list"),
    (b'{"id": 1, "usernames": false}', "list"),
    (b'{"id": 1, "email_addresses": ["a"], "email_addresses": "[\\"a\\"]"}', "list"),
    (b'{"passwords": {"id": null}, "id": 1}', "list"),
]

# Synthetic, hand-checkable batch. File 5 has a duplicate id, 6 and 7 are invalid, 9 is missing.
SMALL_DELIVERY = {
    "0000001.json": b"""{"id": 1, "timestamp": "2020-03-01", "country": "US",
        "passwords": ["h1", "h1", "h2"], "usernames": ["u1"], "email_addresses": [" A@Mail.test "],
        "domain_names": ["www.alpha.test", " Mail.Alpha.test ", "login.test"],
        "services": ["https://accounts.alpha.test/signin", "https://beta.test/"]}""",
    "0000002.json": b"""{"id": "2", "timestamp": "2022-12-31", "country": "US",
        "passwords": ["h2", "", null], "usernames": null, "email_addresses": [""],
        "domain_names": ["shop.site.co.test", "site.example.", " "],
        "services": ["http://m.delta.test/login", "HTTPS://GAMMA.TEST/"]}""",
    "0000003.json": b"""{"id": 3, "timestamp": "2019-1-1", "country": "us", "passwords": ["h1"],
        "services": ["https://login.gamma.test/"]}""",
    "0000004.json": b'{"id": 4, "timestamp": "03/01/2020", "country": ""}',
    "0000005.json": b'{"id": 1, "timestamp": "2021-01-01", "country": "FR", "passwords": ["h3"]}',
    "0000006.json": b'{"id": 6, "passwords": ["h1"',
    "0000007.json": b'{"country": "US", "passwords": ["h2"]}',
    "0000008.json": b'{"id": 8, "timestamp": "2021-06-15", "country": "ZZ", "passwords": ["h4"]}',
    "0000010.json": b'{"id": 10, "timestamp": "2020-01-01", "country": "US"}',
}

EDGE_CASE_FILENAMES = [
    "0414699.json",
    "00414701.json",
    "414702.json",
    "0414703.JSON",
    "0414704.json.tmp",
    "0414705.json\n",
    "0414706_json",
    "a/0414707.json",
    "_0414708.json",
    "",
    "..",
    "10000000.json",
    "9223372036854775807.json",
    "9223372036854775808.json",
]

MISSING_VALUES = [None, "", " ", "   "]

HOSTS = [
    *(
        "alpha.test",
        "www.alpha.test",
        "mail.alpha.test",
        "beta.test",
        "m.beta.test",
        "gamma.test",
    ),
    *(
        "accounts.delta.test",
        "WWW.Delta.TEST",
        "login.test",
        "www.m.test",
        "shop.a.co.test",
    ),
    *(
        "www.alpha.test.",
        "a..test",
        ".test",
        ".",
        "www.",
        "localhost",
        "a_b.alpha.test",
    ),
    *(
        " alpha.test ",
        "alpha.test\n",
        "\tbeta.test",
        "\xa0beta.test",
        "BÜCHER.test",
        "xalpha.test",
    ),
    *("192.0.2.7", "alpha.test:8443", "u@alpha.test", "\U0001f642.test", "\uffee.test"),
    "a." * 1500 + "gamma.test",
]

COUNTRIES = [
    *["US"] * 30,
    *["IN"] * 6,
    "NA",
    "us",
    " US",
    "ZZ",
    "UNKNOWN",
    "unknown",
    *MISSING_VALUES,
]

ADDRESSES = [
    *["192.0.2.1"] * 8,
    *(
        "192.0.2.2",
        " 192.0.2.2 ",
        "198.51.100.255",
        "0.0.0.0",
        "192.0.2.256",
        "192.0.02.1",
    ),
    *("192.0.2", "192.0.2.1\n", "2001:db8::1", 'a,"b"\\\r\n', *MISSING_VALUES),
]

# Synthetic email addresses.
EMAILS = [
    *["nobody@alpha.test"] * 8,
    *(
        " Ann@Alpha.test ",
        "ann@alpha.test",
        "a@b@c",
        "@alpha.test",
        "ann@",
        "plain",
        *MISSING_VALUES,
    ),
]


def make_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the declared schema of ``table_name``."""
    return create_literal_df(spark, rows, SCHEMAS[table_name])


def make_child_df(spark, table_name, pairs):
    """Create a child table DataFrame from ``(record_id, value)`` pairs."""
    return make_df(
        spark, table_name, [(index, *pair) for index, pair in enumerate(pairs, start=1)]
    )


def make_device_files_df(spark, files):
    """Create a ``device_files`` DataFrame from a mapping of filename to content."""
    return make_df(
        spark, "device_files", [(name, NOON, data) for name, data in files.items()]
    )


def document(**fields):
    return json.dumps(fields).encode()


def write_files(folder, files):
    """Write a mapping of filename to content to disk, skipping invalid filenames."""
    folder.mkdir(exist_ok=True)
    for name, data in files.items():
        if "/" not in name and name.strip("."):
            (folder / name).write_bytes(data)
    return folder


def write_table(path, table_name, rows):
    schema = SCHEMAS[table_name]
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), path)


def write_table_folder(folder, tables):
    """Write one Parquet file per declared table. Tables missing from ``tables`` are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def awkward(seed=7):
    """Generate dirty, skewed tables where one record and one value cover a third of the rows."""
    rng = random.Random(seed)
    ids = [-5, 0, 2**62, *range(1, 1400)]
    boundary_dates = [
        date(2018, 12, 31),
        date(2019, 1, 1),
        date(2022, 12, 31),
        date(2023, 1, 1),
    ]

    def random_date():
        typical = date(2019, 1, 1) + timedelta(
            rng.randrange(0, 1460, rng.choice([30, 31]))
        )
        return rng.choice(
            [*[typical] * 30, *boundary_dates, date(1970, 1, 1), date(2036, 2, 7), None]
        )

    def random_host():
        return rng.choice(
            ["alpha.test", rng.choice(HOSTS), f"site{rng.randrange(60)}.test"]
        )

    def random_url():
        scheme = rng.choice(
            [*["https://"] * 8, "http://", "", "HTTPS://", "android://", "/"]
        )
        path = rng.choice(
            ["", "/", "/LOGIN", "/a\nsignup", "/login?reset", "?signin", "/x/y.z"]
        )
        return rng.choice([*[scheme + random_host() + path] * 40, *MISSING_VALUES])

    def random_token():
        return rng.choice(
            ["hot", " ", rng.choice([f"t{rng.randrange(700)}", "HOT", "", None])]
        )

    def random_email():
        return rng.choice(
            [rng.choice(EMAILS), f"u{rng.randrange(500)}@{rng.choice(HOSTS[:4])}"]
        )

    factories = {
        "passwords": random_token,
        "domain_names": lambda: rng.choice([*[random_host()] * 40, *MISSING_VALUES]),
        "services": random_url,
        "usernames": lambda: rng.choice(
            ["admin", " Admin", f"u{rng.randrange(300)}", *MISSING_VALUES]
        ),
        "email_addresses": random_email,
    }

    def random_record_id():
        return rng.choice([*[3] * 10, *[rng.choice(ids)] * 18, None, 99_999])

    def random_document():
        lists = {
            name: [factory() for _ in range(rng.randrange(4))]
            for name, factory in factories.items()
        }
        return document(
            id=rng.choice([3, rng.randrange(1390, 1420)]), country="US", **lists
        )

    contents = [data for data, _ in FILE_PARSE_CASES] + [
        random_document() for _ in range(80)
    ]
    contents += contents[-5:] + [document(id=99_999, passwords=["edge"])]
    numbers = range(414_700, 414_700 + len(contents))
    files = {
        f"{number:07d}.json": data
        for number, data in zip(numbers, contents, strict=True)
    }
    files |= {
        name: random_document()
        for name in [*EDGE_CASE_FILENAMES, f"{numbers.stop + 1:07d}.json"]
    }
    processed_names = [
        "gone.json",
        *list(files)[:3],
        *rng.sample(list(files)[70:130], 12),
        EDGE_CASE_FILENAMES[3],
    ]

    tables = {
        name: [(3 * index, random_record_id(), factory()) for index in range(3000)]
        for name, factory in factories.items()
    }
    tables["passwords"] += [
        (10_000 + index, ids[index], "edge") for index in range(500)
    ]
    terms = [
        *HOSTS,
        *EMAILS[7:],
        "test",
        "co.test",
        "test.",
        *(random_email() for _ in range(60)),
    ]
    entries = [
        (kind, term) for term in terms for kind in ("email", "domain", "EMAIL", None)
    ]
    timestamps = [
        None,
        *(NOON + timedelta(minutes=m) for m in (0, 30, 60, 91, 91, 500, -28_000_000)),
    ]
    return tables | {
        "records": [
            (key, rng.choice(ADDRESSES), random_date(), rng.choice(COUNTRIES), keyboard)
            for key in ids
            for keyboard in rng.choices(
                ["Qwerty", " qwerty", "Azerty (a, b)", "UNKNOWN", *MISSING_VALUES]
            )
        ],
        "device_files": [(name, NOON, data) for name, data in files.items()],
        "processed_files": [
            (name, timestamps[index % len(timestamps)], index % 3 > 0, None)
            for index, name in enumerate(processed_names)
        ],
        "deletion_requests": [
            (key, NOON) for key in (3, 3, None, 99_999, -5, 77, 123_456)
        ],
        "watchlist": [(index, *entry) for index, entry in enumerate(entries)],
        "countries": [
            ("US", "Usaria"),
            ("IN", "Inland, Ö'"),
            ("NA", "Usaria"),
            ("FR", "Frey"),
        ],
        "ecosystem_domains": [
            ("alpha.test", "Zed"),
            ("beta.test", "Zed"),
            ("delta.test", "Ab"),
        ],
    }
