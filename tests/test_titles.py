"""Titles checks, serial keys and snapshot round trips."""

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import constraints


def _made_up_titles(spark):
    # Made-up catalogue rows covering each constraint: NULL title, repeated id_movie, 255 and 256 characters.
    rows = [(1, "tm1", "ok", None), (2, "tm2", None, "x"), (3, "tm1", "dup", ""), (4, "tm4", "a" * 255, None),
            (5, "tm5", "b" * 256, None), (6, None, "c" + " " * 300, "d, \"e\"\nf\\ g ")]
    base = spark.createDataFrame(rows, "id long, id_movie string, title string, description string")
    return base.select(*[F.col(f.name).cast(f.dataType) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.TITLES.fields])


def test_each_planted_violation_is_found(spark):
    t = _made_up_titles(spark)
    assert sorted(map(tuple, constraints.check_not_null(t).collect())) == [(2, "title"), (6, "id_movie")]
    assert [tuple(r) for r in constraints.check_unique(t).collect()] == [("id_movie", "tm1", 2)]
    assert [tuple(r) for r in constraints.check_max_length(t).collect()] == [(5, "title", 255, 256)]
    report = {(r.rule, r.column_name): r.violations for r in constraints.validation_report(t).collect()}
    assert len(report) == 15
    assert report[("not_null", "title")] == 1 and report[("unique", "id_movie")] == 2
    assert report[("max_length", "title")] == 1 and report[("not_null", "id")] == 0
    reasons = {r.id: r.reasons for r in constraints.reject_reasons(t).collect()}
    assert reasons[1] == [] and reasons[3] == ["unique:id_movie"] and reasons[4] == []
    assert reasons[2] == ["not_null:title"] and reasons[5] == ["max_length:title"]


def test_serial_key_over_many_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id"), F.format_string("tm%05d", (F.col("id") * 7919) % 5000).alias("id_movie"))
    got = constraints.serial_key(df.repartition(13), 0).collect()
    by_id = {r.id: r.serial_id for r in got}
    expected = sorted(range(5000), key=lambda i: f"tm{(i * 7919) % 5000:05d}")
    assert [by_id[i] for i in expected] == list(range(1, 5001))


def test_dense_index_keeps_null_groups_and_spreads_a_hot_group(spark):
    from postpulse.operators.ordering import dense_index
    # Made-up rows: one group holds most rows, one group key is NULL.
    rows = [("hot", i) for i in range(3000)] + [(None, i) for i in range(5)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, pos long").repartition(9)
    got = dense_index(df, ["g"], ["pos"], "idx").collect()
    assert len(got) == len(rows)
    assert all(r.idx == r.pos for r in got)
