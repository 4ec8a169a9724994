"""Column functions agree with plain-Python statements on edge values."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st

from landed_oracle import exact_id, parse_time
from postpulse.functions import bucket_start, exact_long, parse_iso_timestamp

TIMES = [
    "2024-03-09T11:03:22.120-03:00", "2024-03-09T11:03:22Z", "2024-03-09T11:03:22", "2024-03-09 11:03:22",
    "2024-03-09T23:59:59.999999+05:30", "2024-02-30T01:00:00Z", "2024-03-09T25:00:00Z", "2024-03-09T10:60:00Z",
    "2024-03-09T10:00:60Z", "2024-03-09T10:00:00.1234567Z", "2024-03-09 11:03:22Z", "2024-03-09T11:03:22+24:00",
    "", "not a time", None, "2024-03-09T00:00:00.5-00:30",
]


def test_parse_iso_timestamp(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s")).collect()]
    assert got == [parse_time(t) for t in TIMES]
    assert got[0] == dt.datetime(2024, 3, 9, 14, 3, 22, 120000)


IDS = ["0", "-1", "1576700000000000001", "1576700000000000002", "9223372036854775807", "9223372036854775808",
       "-9223372036854775808", "-9223372036854775809", " 12", "12 ", "1e3", "", "12x", "+5", None]


def test_exact_long(spark):
    df = spark.createDataFrame([(i,) for i in IDS], "s string")
    assert [r[0] for r in df.select(exact_long("s")).collect()] == [exact_id(i) for i in IDS]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-2**63, max_value=2**63 - 1), min_size=1, max_size=20))
def test_exact_long_never_merges_ids(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "s string")
    assert [r[0] for r in df.select(exact_long("s")).collect()] == values


TEXTS = [("#EmberCrown", True), ("#embercrown.", True), ("a #EMBERCROWN, b", True), ("#EmberCrowns", False),
         ("x#EmberCrown", False), ("#EmberCrown_", False), ("#EmberCrown1", False), ("(#EmberCrown)", True),
         ("é#EmberCrown", False), ("#EmberCrownñ", False), ("#Ember Crown", False), ("##EmberCrown", True),
         (None, False)]


@pytest.mark.parametrize("minutes,expected", [(10, dt.datetime(2024, 1, 1, 21, 0)), (60, dt.datetime(2024, 1, 1, 21, 0)),
                                              (5, dt.datetime(2024, 1, 1, 21, 5))])
def test_bucket_start_edges(spark, minutes, expected):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 21, 9, 59, 999999),), (None,)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(bucket_start("ts", minutes)).collect()] == [expected, None]


def test_bucket_width_must_divide_an_hour():
    with pytest.raises(ValueError):
        bucket_start("ts", 7)
