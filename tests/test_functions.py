"""Tests for the column cleaning and parsing functions. All malformed inputs are synthetic."""

import html
import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gradyield.functions import dates, nulls, numbers, places, text
from tests.support import make_df, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    def assert_cases(column_fn, cases, data_type="string"):
        df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = [
            result for (result,) in df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_plain_text(check):
    cases = {
        "<b>R&amp;D</b>&nbsp; lead": "R&D lead",
        "a<br>b": "ab",
        "&lt;i&gt;x": "x",
        "&amp;lt;": "&lt;",
        "&copy 2025 &zzz; &notin; &#x2605; &#150;": "© 2025 &zzz; ∉ ★ –",
        "a <> b <\n/p> c < d": "a <> b c < d",
        "\x1f one\N{EM SPACE}two\N{IDEOGRAPHIC SPACE} \x85": "one two",
        "&#" + "9" * 5000 + ";": "\N{REPLACEMENT CHARACTER}",
        "<" * 200_000: "<" * 200_000,
        "": "",
        None: "",
    }
    check(text.plain_text, cases)


def test_plain_text_and_strip_match_python_on_random_markup(check):
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        "<",
        ">",
        "&",
        "amp",
        ";",
        "#",
        "60",
        "lt",
        "a",
        "🚀",
        " ",
        "\N{ZERO WIDTH SPACE}",
    ] * 4
    rng = random.Random(1)
    samples = ["".join(rng.choices(fragments + whitespace, k=12)) for _ in range(2000)]
    expected = {
        s: " ".join(re.sub("<[^>]+>", "", html.unescape(s)).split()) for s in samples
    }
    check(text.plain_text, expected)
    check(text.strip, {sample: sample.strip() for sample in samples})


def test_words_and_terms(check):
    check(text.words, {"R&D Café-2 r": ["r", "d", "café", "2"], "--": [], None: []})
    check(
        text.terms,
        {"SQL, go & sql9 Größe 日本語": ["sql", "größe", "日本語"], None: []},
    )


def test_employer_key(check):
    cases = {
        "ACME, Inc.": "acme",
        " Acme & Co Ltd": "acme co",
        "Co.": "co",
        "Tesco": "tesco",
        "Café\n9": "café 9",
        "&&": "",
        None: None,
    }
    check(text.employer_key, cases)


def test_parse_float(check):
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "55,000",
        "$4",
        "30d",
        "0x10",
        "1\n",
        "٣",
        None,
    ]
    valid = {"-5": -5.0, "+.5": 0.5, "7.": 7.0, "5.5e4": 55000.0}
    check(numbers.parse_float, valid | dict.fromkeys(invalid))


def test_parse_whole(check):
    check(
        numbers.parse_whole,
        {"1.0E7": 10**7, "9007199254740993": 2**53 + 1, "1e99999": None},
    )


def test_parse_amounts(check):
    invalid = dict.fromkeys([">=239,200", "—", "50-60", "1e3", ",", "", None])
    check(numbers.parse_amount, {" 1,234.5 ": 1234.5, "-0.2": -0.2} | invalid)
    rounded = {
        "1,234.5": 1235,
        "-2.5": -3,
        "0.4" + "9" * 60: 0,
        str(2**63 - 1): 2**63 - 1,
    }
    check(
        numbers.parse_whole_amount,
        rounded | invalid | {str(2**63): None, "9" * 50: None},
    )


def test_round_to_long(check):
    cases = {2.5: 3, -2.5: -3, 0.49999999999999994: 0, -0.4: 0, 2.0**52 + 1: 2**52 + 1}
    edge_cases = {
        -(2.0**63): -(2**63),
        2.0**63: None,
        1e300: None,
        float("nan"): None,
        None: None,
    }
    check(numbers.round_to_long, cases | edge_cases, "double")


def test_written_date(check):
    valid = [
        "2025-12-06",
        "2025-12-06T23:30:00-08:00",
        "2025-12-06 00:00",
        "2025-12-06T00:10:59.123456789Z",
    ]
    invalid = [
        "2025",
        "12/06/2025",
        " 2025-12-06",
        "2025-12-06\n",
        "2025-12-06Z",
        "2025-02-30",
        "0000-01-01",
        "2025-12-06T24:00",
        "2025-12-06T10:00:60",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, date(2025, 12, 6)) | dict.fromkeys(invalid)
    check(dates.written_date, cases)


def test_notice_timestamp(check):
    valid = {
        "1/5/2024": datetime(2024, 1, 5),
        "\xa02024-01-05 17:30:09 ": datetime(2024, 1, 5, 17, 30, 9),
        "03/10/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2/30/2024",
        "1/5/24",
        "2024",
        "2024-1-5",
        "1/5/2024 - 2/5/2024",
        "TBD",
        "",
        None,
    ]
    check(
        dates.notice_timestamp, valid | dict.fromkeys([*invalid, "1/5/2024 24:00:00"])
    )


def test_null_tokens_match_exactly_and_null_words_ignore_case_and_padding(check):
    tokens = dict.fromkeys([*nulls.CSV_NULL_TOKENS, None])
    unchanged = {" Nancy ": " Nancy ", " ": " ", "nanx0": "nanx0"}
    variants = [" N/A ", "nOnE\xa0", "nan.0"]
    check(
        lambda _: nulls.nullify_csv_tokens("value"),
        tokens | unchanged | dict(zip(variants, variants)),
    )
    check(
        lambda _: nulls.nullify_null_words("value"),
        tokens | unchanged | dict.fromkeys(variants),
    )


def test_state_name(check):
    check(places.state_name, {"CA": "California", "DC": "DC", "ca": "ca", None: None})


def test_extract_location_part(check):
    cases = {
        "Austin,\xa0Travis County, TX": ["Austin", "Travis County"],
        "US": ["US", None],
        "Reno,": ["Reno", ""],
        " ": ["", None],
        "": [None, None],
        None: [None, None],
    }
    check(
        lambda c: F.array(
            places.extract_location_part(c, 0), places.extract_location_part(c, 1)
        ),
        cases,
    )
