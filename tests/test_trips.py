"""Trip jobs against their reference SQL on the small and the dirty exports."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same, data_dir, duck, duck_rows, plan_text, spark_rows
from tessera.jobs import trips as jobs
from tessera.plans import trips as plan
from tessera.sources.tables import BIKE_TRIPS_SCHEMA

# (job, reference SQL, whether row order is part of the result)
CASES = [
    ("trips_count", jobs.TRIPS_COUNT_SQL, False),
    ("trips_time_span", jobs.TRIPS_TIME_SPAN_SQL, False),
    ("trips_fleet_size", jobs.TRIPS_FLEET_SIZE_SQL, False),
    ("trips_subscriber_count", jobs.TRIPS_SUBSCRIBER_COUNT_SQL, False),
    ("trips_by_start_station", jobs.TRIPS_BY_START_STATION_SQL, True),
    ("trips_by_end_station", jobs.TRIPS_BY_END_STATION_SQL, True),
    ("trips_by_daypart", jobs.TRIPS_BY_DAYPART_SQL, False),
    ("trips_by_day", jobs.TRIPS_BY_DAY_SQL, True),
    ("trips_by_hour", jobs.TRIPS_BY_HOUR_SQL, True),
    ("trips_weekday_by_hour", jobs.TRIPS_WEEKDAY_BY_HOUR_SQL, True),
    ("trips_subscriber_weekday_by_hour", jobs.TRIPS_SUBSCRIBER_WEEKDAY_BY_HOUR_SQL, True),
    ("trips_subscriber_by_day", jobs.TRIPS_SUBSCRIBER_BY_DAY_SQL, True),
    ("trips_customer_by_day", jobs.TRIPS_CUSTOMER_BY_DAY_SQL, True),
    ("trips_top_routes", jobs.TRIPS_TOP_ROUTES_SQL, True),
    ("trips_weekend_top_routes", jobs.TRIPS_WEEKEND_TOP_ROUTES_SQL, True),
    ("trips_weekend_top10_routes", jobs.TRIPS_WEEKEND_TOP10_ROUTES_SQL, True),
    ("trips_subscriber_weekday_top_routes", jobs.TRIPS_SUBSCRIBER_WEEKDAY_TOP_ROUTES_SQL, True),
    ("trips_customer_weekday_top_routes", jobs.TRIPS_CUSTOMER_WEEKDAY_TOP_ROUTES_SQL, True),
    ("trips_commuter_top_routes", jobs.TRIPS_COMMUTER_TOP_ROUTES_SQL, True),
    ("trips_round_trip_count", jobs.TRIPS_ROUND_TRIP_COUNT_SQL, False),
    ("trips_round_trips_by_station", jobs.TRIPS_ROUND_TRIPS_BY_STATION_SQL, True),
    ("trips_weekday_hour_profile", jobs.TRIPS_WEEKDAY_HOUR_PROFILE_SQL, True),
    ("trips_commuter_subscriber_count", jobs.TRIPS_COMMUTER_SUBSCRIBER_COUNT_SQL, False),
    ("trips_commuter_subscriber_share", jobs.TRIPS_COMMUTER_SUBSCRIBER_SHARE_SQL, False),
    ("trips_station_by_day", jobs.TRIPS_STATION_BY_DAY_SQL, True),
    ("trips_weekend_by_rider_type", jobs.TRIPS_WEEKEND_BY_RIDER_TYPE_SQL, False),
    ("trips_by_landmark", jobs.TRIPS_BY_LANDMARK_SQL, True),
    ("station_name_drift", jobs.STATION_NAME_DRIFT_SQL, True),
    ("trips_duration_profile", jobs.TRIPS_DURATION_PROFILE_SQL, True),
    ("trips_by_end_landmark", jobs.TRIPS_BY_END_LANDMARK_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    source = data_dir(folder)
    got = spark_rows(getattr(jobs, name)(spark, source))
    want = duck_rows(duck(source), sql)
    assert_same(got, want, ordered)


def test_trip_load_round_trip_and_rerun(spark):
    source = data_dir("odd")
    first = jobs.trip_load(spark, source)
    assert [(f.name, f.dataType) for f in first.schema] == \
        [(f.name, f.dataType) for f in BIKE_TRIPS_SCHEMA]
    want = duck_rows(duck(source), jobs.TRIP_LOAD_SQL)
    assert_same(spark_rows(first), want)
    again = jobs.trip_load(spark, source)
    assert_same(spark_rows(again), want)


def test_fleet_size_estimate_within_five_percent(spark):
    source = data_dir("sf0.01")
    est = jobs.trips_fleet_size_approx(spark, source).first()["bikes_estimate"]
    exact = jobs.trips_fleet_size(spark, source).first()["bikes"]
    assert abs(est - exact) <= 0.05 * exact


def _trips(spark, rows):
    full = []
    for i, (start, duration, sname, ename, rider) in enumerate(rows):
        full.append((i, duration, start, sname, 1, start + dt.timedelta(seconds=duration),
                     ename, 2, 7, None, rider))
    return spark.createDataFrame(full, BIKE_TRIPS_SCHEMA)


def test_commute_duration_bounds_are_inclusive(spark):
    monday_8 = dt.datetime(2024, 1, 1, 8, 0, 0)
    df = _trips(spark, [(monday_8, d, "A", "B", "Subscriber") for d in (119, 120, 50400, 50401)])
    assert plan.commuter_top_routes(df).first()["trip_freq"] == 2


def test_daypart_truncates_fractions(spark):
    day = dt.datetime(2024, 1, 1)
    starts = [day.replace(hour=4, minute=59, second=59), day.replace(hour=5),
              day.replace(hour=11, minute=59, second=59, microsecond=500000),
              day.replace(hour=12), day.replace(hour=18)]
    df = _trips(spark, [(s, 300, "A", "B", None) for s in starts])
    row = plan.daypart_counts(df).first()
    assert (row["morning"], row["afternoon"]) == (2, 1)


def test_station_by_day_names_follow_dates(spark):
    # Only Monday and Wednesday trips: names must not shift into the gap.
    rows = [(dt.datetime(2024, 1, 1, 9), 300, "Hub", "X", "Customer"),
            (dt.datetime(2024, 1, 3, 9), 300, "Y", "Hub", "Customer"),
            (dt.datetime(2024, 1, 3, 10), 300, "Hub", "Hub", "Customer")]
    out = [tuple(r) for r in plan.station_by_day(_trips(spark, rows), "Hub").collect()]
    assert out == [(2, "Monday", 1), (4, "Wednesday", 2)]


def test_copies_count_once_and_null_end_is_a_route(spark):
    start = dt.datetime(2024, 1, 6, 9)
    df = _trips(spark, [(start, 300, "A", None, "Customer")] * 1)
    doubled = df.unionByName(df)
    assert spark_rows(plan.top_routes(doubled)) == [("A", None, 1)]
    assert plan.round_trip_count(doubled).first()[0] == 0


def test_top_routes_plan_has_no_global_sort(spark):
    text = plan_text(plan.top_routes(jobs.load(spark, data_dir("sf0.01"))))
    assert "TakeOrderedAndProject" in text


def test_duration_filter_reaches_the_scan(spark):
    text = plan_text(plan.commuter_subscriber_count(jobs.load(spark, data_dir("sf0.01"))))
    assert "GreaterThanOrEqual(duration_sec,120)" in text
    assert "ReadSchema: struct<trip_id:bigint,duration_sec:bigint,start_date:timestamp_ntz,subscriber_type:string>" in text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_agree_with_each_other(spark, folder):
    source = data_dir(folder)
    trips_n = jobs.trips_count(spark, source).first()["trips"]

    def total(df, col):
        return sum(r[col] for r in df.collect())

    assert total(jobs.trips_by_day(spark, source), "frequency") == trips_n
    assert total(jobs.trips_by_hour(spark, source), "frequency") == trips_n
    assert total(jobs.trips_by_start_station(spark, source), "frequency") == trips_n
    assert total(jobs.trips_by_end_station(spark, source), "frequency") == trips_n
    assert total(jobs.trips_by_landmark(spark, source), "trips") == trips_n
    weekday = total(jobs.trips_weekday_by_hour(spark, source), "frequency")
    weekend = total(jobs.trips_weekend_by_rider_type(spark, source), "trip_freq")
    assert weekday + weekend == trips_n
    assert total(jobs.trips_round_trips_by_station(spark, source), "trip_freq") == \
        jobs.trips_round_trip_count(spark, source).first()["trip_freq"]
    share = jobs.trips_commuter_subscriber_share(spark, source).first()
    assert share["subscriber_trips"] == jobs.trips_commuter_subscriber_count(spark, source).first()["trip_freq"]
    assert 0 <= share["pct"] <= 100


def test_reports_on_the_landed_table_count_each_trip_once(spark):
    source = data_dir("odd")
    landed = jobs.trip_load(spark, source)
    assert spark_rows(plan.top_routes(landed)) == duck_rows(duck(source), jobs.TRIPS_TOP_ROUTES_SQL)
    for trips in (landed, landed.union(landed)):
        for report in (plan.trip_count, plan.trips_by_day, plan.round_trip_count):
            assert_same(spark_rows(report(trips)), spark_rows(report(jobs.load(spark, source))))
