"""Unit tests for column expressions, using input and expected value pairs."""

import math
import sys
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from macrotide.functions import dates, documents, maturity, numbers, text
from macrotide.sources.datasets import DATA_SOURCES_SCHEMA, build_schema


@pytest.fixture
def check(spark):
    """Assert that a column function maps each input of ``cases`` to its expected value."""

    def assert_cases(column_func, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        results = [
            row[0] for row in input_df.select(column_func(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def make_null_inputs(*inputs):
    return dict.fromkeys(inputs)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_is_parsed_strictly(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_dates = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
    invalid_dates = make_null_inputs(None, "", "2023-02-29", "0000-01-01", "2024-1-5")
    invalid_dates |= make_null_inputs("2024-01-05\n", "2024-01-05 x")
    check(text.parse_date, "string", valid_dates | invalid_dates)
    invalid_numbers = make_null_inputs(
        "", "-", "NaN", "Infinity", "1e999", " 1", "1d", "1,250.00", ".5", "٣"
    )
    check(
        text.parse_number,
        "string",
        {"3.50": 3.5, "+7": 7.0, "-1E-2": -0.01} | invalid_numbers,
    )
    valid_integers = {"-07": -7, str(2**63 - 1): 2**63 - 1}
    check(
        text.parse_integer,
        "string",
        valid_integers | make_null_inputs("3.0", str(2**63)),
    )
    check(
        text.parse_month,
        "string",
        {"+03": 3, "12": 12} | make_null_inputs("0", "13", "-1"),
    )
    check(
        text.parse_year,
        "string",
        {"1": 1, "09999": 9999} | make_null_inputs("0", "10000"),
    )


def test_white_space_matches_unicode_definition(check):
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators
    padded = f"{text.WHITE_SPACE}a \tb{text.WHITE_SPACE}"
    check(
        text.strip_white_space,
        "string",
        {padded: "a \tb", text.WHITE_SPACE: "", "à": "à"},
    )


def test_normalise_label_only_affects_ascii_case_and_white_space(check):
    cases = {" ACE \r\n\tMart ": "ace mart", "É\xa0A": "É\xa0a"} | make_null_inputs(
        None, "", " \n"
    )
    check(text.normalise_label, "string", cases)


def test_non_finite_numbers(check):
    check(
        numbers.finite,
        "double",
        {-1.5: -1.5} | make_null_inputs(None, math.nan, math.inf, -math.inf),
    )
    check(numbers.nan_to_null, "double", {math.inf: math.inf, math.nan: None})
    not_positive = dict.fromkeys([0.0, math.nan, math.inf], False)
    check(numbers.is_positive, "double", {1e-300: True} | not_positive)
    check(numbers.log_volume, "double", {100.0: 2.0} | make_null_inputs(0.0, -1.0))
    check(numbers.rounded, "double", {0.49999999999: 0.5, -2.5e-9: -3e-9})


def test_timestamp_functions_ignore_session_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    truncated = {ts: ts.replace(microsecond=0) for ts in (dst_gap_ts, pre_epoch_ts)}
    check(dates.whole_seconds, "timestamp_ntz", truncated)
    labels = {
        dst_gap_ts: ["2024-03-10T02", "2024-03-10", "2024-03", "2024"],
        None: [None] * 4,
    }
    check(
        lambda ts: F.array(*[dates.format_period(ts, grain) for grain in dates.GRAINS]),
        "timestamp_ntz",
        labels,
    )


def test_calendar_conversions(check):
    check(
        dates.year_to_date,
        "long",
        {2019: date(2019, 1, 1)} | make_null_inputs(0, 10_000, 2**40),
    )
    check(dates.quarter_number, "date", {date(1970, 3, 31): 0, date(1969, 12, 1): -1})
    nanos = {-1: datetime(1969, 12, 31, 23, 59, 59, 999_999)}
    nanos[1_700_000_000_123_456_789] = datetime(2023, 11, 14, 22, 13, 20, 123_456)
    check(dates.from_epoch_nanos, "long", nanos)
    check(
        dates.parse_timestamp,
        "string",
        {"2024-03-01": datetime(2024, 3, 1), None: None},
    )
    day_first = {"17/05/2016": datetime(2016, 5, 17)}
    check(lambda value: dates.parse_timestamp(value, "dd/MM/yyyy"), "string", day_first)
    with pytest.raises(SparkRuntimeException, match="is no timestamp"):
        check(dates.parse_timestamp, "string", day_first)


def test_tenure_years_always_drops_last_character(check):
    cases = {"10Y": 10, "6M": 6, "12": 1, "3\n": 3} | make_null_inputs(
        None, "", "Y", "-3Y", " 3Y", "10000Y"
    )
    check(maturity.tenure_years, "string", cases)


def test_maturity_features(check):
    def build_features(bond):
        trading_date = F.lit(date(2024, 5, 20))
        year = bond["year"]
        month = bond["month"]
        return F.struct(
            maturity.issued_date(year, month, F.lit(3)),
            maturity.remaining_annual_payments(trading_date, year, month),
            maturity.remaining_months(trading_date, year, month),
        )

    cases = {
        (2026, 3): (date(2023, 3, 1), 2, 22),
        (2026, 5): (date(2023, 5, 1), 3, 24),
        (3, 1): (None, -2021, -24256),
        (2026, None): (None, None, None),
    }
    check(build_features, "struct<year: int, month: int>", cases)


def test_parse_document_requires_single_complete_json_object(check):
    schema = build_schema(data=ArrayType(build_schema(n="long", x="double")))
    parseable = {
        "{}": (None,),
        ' {"data":\n[{"n": 1, "x": 2, "other": []}]}\n': ([(1, 2.0)],),
        '{"data": [{"n": 1.0, "x": 2}, 5, {"n": 3, "x": "4"}]}': (
            [(None, 2.0), (None, None), (3, None)],
        ),
        '{"data": 7}': (None,),
        '{"data": "[{\\"n\\": 1}]"}': (None,),
        '{"data": ["{\\"n\\": 1}", {"n": 2}]}': ([(None, None), (2, None)],),
    }
    malformed = make_null_inputs(None, "", "null", "[{}]", "{}x", "{}}", "{},{}")
    malformed |= make_null_inputs(
        "{'data': []}", '{"data": [{}', '{}],"end":true} junk', '{}],"x":[{}'
    )
    check(
        lambda body: documents.parse_document(body, schema),
        "string",
        parseable | malformed,
    )


def test_parse_document_unescapes_strings_once_despite_type_mismatch(check):
    schema = build_schema(data=ArrayType(build_schema(text="string")))
    body = r'{"data": [{"text": "s\"\\\u0041"}, {"text": {"s": ["s"]}}, {"text": 1}, true]}'
    expected = [('s"\\A',), ('{"s":["s"]}',), ("1",), (None,)]
    check(
        lambda col: documents.parse_document(col, schema), "string", {body: (expected,)}
    )


def test_trim_record_keeps_last_value_for_duplicate_keys(check):
    cases = {
        '{"a": "1", "a": "2", " b": " x y ", "B": null}': {
            "a": "2",
            "b": "x y",
            "B": None,
        },
        '{"a ": "1", "\\ta": null}': {"a": None},
        "{}": {},
        None: None,
    }
    check(
        lambda col: documents.trim_record(F.from_json(col, "map<string, string>")),
        "string",
        cases,
    )


def test_add_provenance_updates_only_first_source(check):
    source = ("name", None, "old", "old notes")
    updated_source = ("name", None, "2025-01-02", "Data from 2006-09-29 to 2025-01-02")
    check(
        lambda sources: documents.add_provenance(
            sources, date(2025, 1, 2), date(2006, 9, 29)
        ),
        DATA_SOURCES_SCHEMA.simpleString(),
        {
            (source, source): [updated_source, source],
            (None, None): [(None, *updated_source[1:]), None],
            (): [],
            None: None,
        },
    )
