"""Time-of-day bands and calendar predicates at their edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.temporal import (COMMUTE_BANDS, day_name, day_number, in_time_bands,
                                        is_commute, is_weekday, is_weekend, second_of_day)


def _frame(spark, stamps, durations=None):
    durations = durations or [600] * len(stamps)
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType()),
                           T.StructField("duration_sec", T.LongType())])
    return spark.createDataFrame(list(zip(stamps, durations)), schema)


def test_commute_band_edges(spark):
    monday = dt.datetime(2024, 1, 1)
    stamps = [monday.replace(hour=5, minute=59, second=59), monday.replace(hour=6),
              monday.replace(hour=10, minute=59, second=59, microsecond=999999), monday.replace(hour=11),
              monday.replace(hour=15, minute=59, second=59), monday.replace(hour=16),
              monday.replace(hour=19, minute=59, second=59), monday.replace(hour=20)]
    got = [r[0] for r in _frame(spark, stamps).select(in_time_bands("ts", COMMUTE_BANDS)).collect()]
    assert got == [False, True, True, False, False, True, True, False]


def test_calendar_numbering_and_names(spark):
    sunday, saturday, monday = dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 8)
    rows = _frame(spark, [sunday, saturday, monday]).select(
        day_number("ts"), day_name("ts"), is_weekday("ts"), is_weekend("ts")).collect()
    assert [tuple(r) for r in rows] == [(1, "Sunday", False, True), (7, "Saturday", False, True),
                                        (2, "Monday", True, False)]


def test_commute_needs_weekday_band_and_duration(spark):
    sunday_8 = dt.datetime(2024, 1, 7, 8)
    monday_8 = dt.datetime(2024, 1, 8, 8)
    df = _frame(spark, [sunday_8, monday_8, monday_8], [600, 600, 50401])
    assert [r[0] for r in df.select(is_commute("ts", "duration_sec")).collect()] == [False, True, False]
    assert df.select(second_of_day(F.lit(dt.datetime(2024, 1, 1, 1, 2, 3, 900000)))).first()[0] == 3723
