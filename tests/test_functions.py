import hashlib
import hmac
from datetime import date, datetime

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from tests.compare import collect_sorted_rows
from wardcast.functions import clock
from wardcast.functions.calendar import is_holiday
from wardcast.functions.measures import accuracy_metrics, rounded_ratio
from wardcast.functions.payloads import parse_object, get_text_field, get_typed_field
from wardcast.functions.secrets import hmac_sha256
from wardcast.plans.dimensions import hours
from wardcast.session import create_literal_df

FORECAST_SCHEMA = "actual double, yhat double, yhat_lower double, yhat_upper double"


def test_clock_functions_ignore_session_timezone_dst_gap(spark):
    timestamps_df = create_literal_df(
        spark, [(datetime(2025, 3, 9, 2, 30, 0, 1),)], "ts timestamp_ntz"
    )
    result_df = timestamps_df.select(
        clock.hour_floor("ts"), clock.hour_ceiling("ts"), clock.time_key("ts")
    )
    assert collect_sorted_rows(result_df) == [
        (datetime(2025, 3, 9, 2), datetime(2025, 3, 9, 3), 2025030902)
    ]


def test_is_holiday_includes_observed_dates_for_weekend_holidays(spark):
    hours_df = hours(spark, datetime(2027, 1, 1), datetime(2028, 1, 1))
    holidays_df = hours_df.filter(is_holiday("ts")).selectExpr("date(ts)").distinct()
    expected = "01-01 01-18 02-15 05-31 06-18 06-19 07-04 07-05 09-06 10-11 11-11 11-25 12-24 12-25"
    assert collect_sorted_rows(holidays_df) == [
        (date.fromisoformat(f"2027-{day}"),) for day in [*expected.split(), "12-31"]
    ]


def test_ratios_round_half_up_without_overflow(spark):
    counts_df = create_literal_df(
        spark, [(201, 200), (1, 8), (1, 0), (2**31 - 1, 1)], "a int, b int"
    )
    ratios = counts_df.select(rounded_ratio("a", "b", 2)).collect()
    assert [ratio for (ratio,) in ratios] == [1.01, 0.13, None, 2**31 - 1]


def test_metrics_skip_zero_actuals_and_missing_bounds(spark):
    rows = [
        (100.0, 110.0, 100.0, 120.0),
        (200.0, 180.0, 170.0, 190.0),
        (0.0, 10.0, 5.0, None),
    ]
    metrics = (
        create_literal_df(spark, rows, FORECAST_SCHEMA).agg(*accuracy_metrics()).first()
    )
    assert metrics.asDict() == pytest.approx(
        {"rmse": 200**0.5, "mape": 0.10, "pi_coverage": 0.5}
    )


# The keys and medical record numbers are synthetic test data.
@pytest.mark.parametrize("key", [b"k", b"k" * 64, b"k" * 65])
def test_hmac_matches_standard_library(spark, key):
    texts = ["MRN0000001", "MRN0000002", "", " é😀"]
    df = create_literal_df(spark, zip([*texts, None]), "text string")
    digests = [
        digest for (digest,) in df.select(hmac_sha256(spark, df.text, key)).collect()
    ]
    expected = [
        hmac.new(key, text.encode(), hashlib.sha256).hexdigest() for text in texts
    ]
    assert digests == [*expected, None]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            IntegerType(),
            {"3": 3, "3.0": 3, "3.5": None, '"3"': None, "true": None, "3e10": None},
        ),
        (
            StringType(),
            {'"{x}"': "{x}", "5": "5", '{"a": 1}': None, '["x"]': None, "null": None},
        ),
        (DoubleType(), {"0.1": 0.1, "1e-7": 1e-7, "7": 7.0, '"7"': None, "[7]": None}),
        (
            TimestampNTZType(),
            {
                '"2025-03-09 02:30:00"': datetime(2025, 3, 9, 2, 30),
                '"2026-01-05T10:11:12.000001Z"': datetime(2026, 1, 5, 10, 11, 12, 1),
                '"2026-01-05 10:00:00+05:30"': datetime(2026, 1, 5, 4, 30),
                '"2026-01-05 23:00:00-02"': datetime(2026, 1, 6, 1),
                '"2026-13-05 10:00:00"': None,
                '"now"': None,
                "2026": None,
            },
        ),
    ],
)
def test_payload_fields_are_parsed_with_strict_types(spark, kind, cases):
    payloads_df = create_literal_df(
        spark, [(f'{{"a": {value}}}',) for value in cases], "payload string"
    )
    actual = payloads_df.select(
        get_typed_field(parse_object("payload", ["a"]), "a", kind)
    ).collect()
    assert [value for (value,) in actual] == list(cases.values())


def test_parser_accepts_only_json_objects_and_allows_duplicate_extra_keys(spark):
    valid = ['{"a": "x"}', ' {"b": 1, "a": "x", "b": {"c": 1, "c": 2}}']
    invalid = [
        "",
        "null",
        "5",
        '"x"',
        '[{"a": "x"}]',
        '{"a": "x"',
        "{'a': 'x'}",
        '{"a": "x", "b": }',
    ]
    payloads_df = create_literal_df(spark, zip(valid + invalid), "payload string")
    document = parse_object("payload", ["a"])
    fields = get_typed_field(document, "a", StringType()), get_text_field(
        "payload", "a"
    )
    actual = payloads_df.select(document.isNotNull(), *fields).collect()
    assert actual == [(True, "x", "x")] * len(valid) + [(False, None, None)] * len(
        invalid
    )
