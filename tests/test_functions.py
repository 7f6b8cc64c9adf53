"""Test edge cases of the scalar column functions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from credlens.execution.frames import create_literal_df
from credlens.functions import addresses, documents, hosts, shares, text
from credlens.functions.file_names import file_number


def service_domain(url):
    return hosts.base_domain(
        hosts.strip_prefix(hosts.url_host(url), hosts.HOST_PREFIXES)
    )


def url_flow(url):
    return hosts.classify_page_flow(hosts.extract_url_path(url))


CASES = {
    text.normalized: {
        " A b ": "a b",
        "\tA\n": "\ta\n",
        "\xa0Ä": "\xa0ä",
        "ΟΔΟΣ": "οδος",
    },
    text.country_bucket: {None: "UNKNOWN", "": "UNKNOWN", "  ": "UNKNOWN", " us": "us"},
    hosts.url_host: {
        "https://accounts.example.test/signin": "accounts.example.test",
        "http://WWW.Example.test/a": "www.example.test",
        "HTTPS://example.test/": "https:",
        " https://example.test/": " https:",
        "https://https://example.test": "https:",
        "https://u@a.test:8443?q": "u@a.test:8443?q",
        "/path": "",
    },
    service_domain: {
        "https://accounts.example.test/signin": "example.test",
        "android://tok@com.example.app/": "android:",
        "https://example.test?next=a.b": "test?next=a.b",
        "http://192.0.2.7/admin": "2.7",
        "https://login.test/": "test",
        "www.m.test": "m.test",
        "shop.example.co.test": "co.test",
        "www.a.example.test.": "a.example.test.",
        "x.a..test": "x.a..test",
        "a.b.test\n": "b.test\n",
    },
    hosts.strict_base_domain: {
        "login.test": "login.test",
        "www.example.test.": "test.",
        "a..test": ".test",
        "localhost": None,
        "a_b.example.test": None,
        "example.test\n": None,
    },
    url_flow: {
        "https://login.test": "other",
        "https://a.test?login": "other",
        "https://a.test/SignIn": "login",
        "https://a.test/login/register": "signup",
        "https://a.test/signup?from=forgot": "reset",
        "HTTPS://login.test": "login",
    },
    addresses.email_provider: {
        "a@b": "b",
        "a@b\n": "b\n",
        "a@": None,
        "@b": None,
        "a@b@c": None,
    },
    addresses.ip_network: {
        "255.0.10.199": "255.0.10.0/24",
        "1.2.3.256": "OTHER",
        "1.2.03.4": "OTHER",
        "1.2.3.٤": "OTHER",
        "": "UNKNOWN",
        None: "UNKNOWN",
    },
    file_number: {
        "0000000.json": 0,
        "10000000.json": 10_000_000,
        "9223372036854775807.json": 2**63 - 1,
        "9223372036854775808.json": None,
        "01000000.json": None,
        "000001.json": None,
        "0000001.json\n": None,
    },
    documents.calendar_day: {
        "2020-3-1": date(2020, 3, 1),
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "2020-03-01 10:00:00", " 2020-03-01", "2020", "0000-01-01"]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_edge_cases(spark, function):
    input_df = create_literal_df(
        spark, [(value,) for value in CASES[function]], "value string"
    )
    assert (
        dict(input_df.select("value", function(col("value"))).collect())
        == CASES[function]
    )


def test_rounded_percent_rounds_half_up_to_two_decimals(spark):
    cases = [
        (92, 640, 14.38),
        (1, 800, 0.13),
        (1, 3, 33.33),
        (10**13, 10**13, 100.0),
        (0, 0, None),
    ]
    cases_df = create_literal_df(spark, cases, "part long, whole long, expected double")
    percent_col = shares.rounded_percent(col("part"), col("whole"))
    assert all(
        actual == expected
        for actual, expected in cases_df.select(percent_col, "expected").collect()
    )
