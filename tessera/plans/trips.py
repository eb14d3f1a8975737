"""Bike-share demand queries over a trips DataFrame.

Input is the raw trip export (see ``tessera.sources.tables.BIKE_TRIPS_SCHEMA``).
The export repeats about 0.3% of trips as identical rows, so every count is of
distinct ``trip_id``: :func:`distinct_trips` applies a query's filter (valid
before de-duplication because copies are identical), projects the columns the
query outputs and keeps one row per ``trip_id``.  The de-duplication exchange
is hashed on values that include the unique ``trip_id``, so a station holding
a large share of trips does not concentrate work; the grouping after it
aggregates map-side first.

Names are compared as exact text: a renamed station or one with a trailing
blank forms its own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.temporal import (AFTERNOON, COMMUTE_MAX_SEC, COMMUTE_MIN_SEC, MORNING,
                                        day_name, day_number, hour_of_day, hour_start, in_time_bands,
                                        is_commute, is_weekday, is_weekend)
from tessera.operators.metrics import (approx_distinct_count, count_rows, distinct_count,
                                       frequency, percent, time_span)
from tessera.operators.ranking import order_by, top_k
from tessera.operators.relations import enrich
from tessera.operators.scans import nearest, running_sum

ROUTE = ["start_station_name", "end_station_name"]
DEFAULT_STATION = "Harborgate Transit Hall"


def distinct_trips(trips: DataFrame, cols: Sequence[Column | str],
                   where: Column | None = None) -> DataFrame:
    """One row per trip_id with the given columns, filtered first by ``where``.

    Copies of a trip are identical rows, so once filtered (on any column)
    ``distinct()`` over ``trip_id`` and the output columns equals
    de-duplication on ``trip_id``.  It plans as a hash aggregate: partial on
    the map side, then one exchange hashed on values that include the unique
    ``trip_id`` and carry only the columns the query outputs.
    """
    df = trips if where is None else trips.where(where)
    outputs = [c for c in cols if not (isinstance(c, str) and c == "trip_id")]
    projected = df.select("trip_id", *outputs)
    return projected.distinct()


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """The trips table: one row per trip_id, every column and value as exported.

    Copies are identical rows, so a plain ``distinct()`` keeps one of each.
    """
    return trips.distinct()


def land_trips(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    """Write the de-duplicated trips table to ``path`` (replacing it) and read it back.

    Values are written unchanged: no trimming, no zone shift, NULLs kept.
    """
    landed = dedupe_trips(trips)
    landed.write.mode("overwrite").parquet(path)
    return spark.read.schema(landed.schema).parquet(path)


def trip_count(trips: DataFrame) -> DataFrame:
    """``trips``: number of distinct trips; one row even on empty input."""
    return distinct_count(trips, "trip_id", name="trips").select(F.col("trips").cast("bigint"))


def trip_time_span(trips: DataFrame) -> DataFrame:
    """``first_start``, ``last_end`` over all rows; copies change nothing."""
    return time_span(trips.select("start_date", "end_date"), "start_date", "end_date")


def fleet_size(trips: DataFrame) -> DataFrame:
    """``bikes``: exact number of distinct bikes."""
    return distinct_count(trips, "bike_number", name="bikes")


def fleet_size_estimate(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``bikes_estimate``: HyperLogLog++ estimate of distinct bikes, for very large sets."""
    return approx_distinct_count(trips.select("bike_number"), "bike_number",
                                 name="bikes_estimate", rsd=rsd)


def rider_count(trips: DataFrame, rider_type: str = "Subscriber") -> DataFrame:
    """``trips``: distinct trips by one rider type (exact, case-sensitive)."""
    df = distinct_trips(trips, [], F.col("subscriber_type") == rider_type)
    return count_rows(df, name="trips")


def station_frequency(trips: DataFrame, station_col: str) -> DataFrame:
    """Trips per start or end station name, busiest first; NULL names form a group."""
    df = distinct_trips(trips, [station_col])
    return order_by(frequency(df, [station_col]),
                    F.col("frequency").desc(), station_col)


def daypart_counts(trips: DataFrame, morning=MORNING, afternoon=AFTERNOON) -> DataFrame:
    """``morning``, ``afternoon``: trips starting in each band, in one scan."""
    df = distinct_trips(trips, ["start_date"])
    return df.agg(F.count_if(in_time_bands("start_date", [morning])).cast("bigint").alias("morning"),
                  F.count_if(in_time_bands("start_date", [afternoon])).cast("bigint").alias("afternoon"))


def _rider_filter(rider_type: str | None) -> Column | None:
    return None if rider_type is None else (F.col("subscriber_type") == rider_type)


def _and(*conds: Column | None) -> Column | None:
    out = None
    for c in conds:
        if c is not None:
            out = c if out is None else (out & c)
    return out


def trips_by_day(trips: DataFrame, rider_type: str | None = None) -> DataFrame:
    """``day``, ``frequency``: trips per day number (Sunday 1), in day order."""
    df = distinct_trips(trips, [day_number("start_date").alias("day")], _rider_filter(rider_type))
    counted = frequency(df, ["day"])
    return counted.select(F.col("day").cast("int"), "frequency").orderBy("day")


def trips_by_hour(trips: DataFrame, weekdays_only: bool = False,
                  rider_type: str | None = None, hour_order: bool = False) -> DataFrame:
    """``hour``, ``frequency``: trips per start hour, busiest first (or in hour order)."""
    cond = _and(is_weekday("start_date") if weekdays_only else None, _rider_filter(rider_type))
    df = distinct_trips(trips, [hour_of_day("start_date").alias("hour")], cond)
    counted = frequency(df, ["hour"])
    counted = counted.select(F.col("hour").cast("int"), "frequency")
    if hour_order:
        return counted.orderBy("hour")
    return counted.orderBy(F.col("frequency").desc(), F.col("hour").asc())


def top_routes(trips: DataFrame, k: int = 5, where: Column | None = None) -> DataFrame:
    """``start_station_name, end_station_name, trip_freq`` for the ``k`` busiest directed routes.

    Round trips are routes; a NULL end name is its own route.  Ties go to the
    smaller start name, then end name, NULLs last.
    """
    df = distinct_trips(trips, ROUTE, where)
    counted = frequency(df, ROUTE, name="trip_freq")
    return top_k(counted, "trip_freq", k, ROUTE)


def commuter_filter() -> Column:
    return is_commute("start_date", "duration_sec")


def commuter_top_routes(trips: DataFrame, k: int = 5) -> DataFrame:
    """Top routes among commuter trips (weekday, commute band, 120-50400 s)."""
    return top_routes(trips, k, commuter_filter())


def weekend_top_routes(trips: DataFrame, k: int = 5) -> DataFrame:
    """Top routes among trips starting on Saturday or Sunday."""
    return top_routes(trips, k, is_weekend("start_date"))


def weekday_rider_top_routes(trips: DataFrame, rider_type: str, k: int = 5) -> DataFrame:
    """Top routes among one rider type's weekday trips."""
    cond = (F.col("subscriber_type") == rider_type) & is_weekday("start_date")
    return top_routes(trips, k, cond)


def round_trip_filter() -> Column:
    # Plain equality: a NULL end name is never a round trip.
    return F.col("start_station_name") == F.col("end_station_name")


def round_trip_count(trips: DataFrame) -> DataFrame:
    """``trip_freq``: trips ending at the station where they started."""
    return count_rows(distinct_trips(trips, [], round_trip_filter()), name="trip_freq")


def round_trips_by_station(trips: DataFrame) -> DataFrame:
    """``start_station_name, trip_freq``: round trips per station, busiest first."""
    df = distinct_trips(trips, ["start_station_name"], round_trip_filter())
    return order_by(frequency(df, ["start_station_name"], name="trip_freq"),
                    F.col("trip_freq").desc(), "start_station_name")


def commuter_subscriber_count(trips: DataFrame, rider_type: str = "Subscriber") -> DataFrame:
    """``trip_freq``: commuter trips by one rider type."""
    cond = commuter_filter() & (F.col("subscriber_type") == rider_type)
    return count_rows(distinct_trips(trips, [], cond), name="trip_freq")


def commuter_subscriber_share(trips: DataFrame, rider_type: str = "Subscriber") -> DataFrame:
    """``subscriber_trips, commuter_trips, pct`` over commuter trips, in one scan."""
    df = distinct_trips(trips, ["subscriber_type"], commuter_filter())
    counts = df.agg(F.count_if(F.col("subscriber_type") == rider_type).cast("bigint")
                    .alias("subscriber_trips"),
                    F.count(F.lit(1)).cast("bigint").alias("commuter_trips"))
    return counts.withColumn("pct", percent(F.col("subscriber_trips"), F.col("commuter_trips")))


def station_by_day(trips: DataFrame, station: str = DEFAULT_STATION) -> DataFrame:
    """``day, day_name, trip_freq``: trips from or to one station per weekday, Sunday first.

    A round trip at the station counts once; names come from the dates, so a
    missing day leaves no gap in the naming.
    """
    cond = (F.col("start_station_name") == station) | (F.col("end_station_name") == station)
    df = distinct_trips(trips, ["start_date"], cond)
    counted = df.groupBy(day_number("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("trip_freq"), F.min("start_date").alias("_any_date"))
    return (counted.select(F.col("day").cast("int"), day_name("_any_date").alias("day_name"),
                           "trip_freq")
            .orderBy("day"))


def weekend_by_rider_type(trips: DataFrame) -> DataFrame:
    """``subscriber_type, trip_freq``: weekend trips per rider type; NULL is a type."""
    df = distinct_trips(trips, ["subscriber_type"], is_weekend("start_date"))
    return frequency(df, ["subscriber_type"], name="trip_freq")


def trips_by_landmark(trips: DataFrame, stations: DataFrame,
                      station_col: str = "start_station_id") -> DataFrame:
    """``landmark, trips``: distinct trips per city of their start (or end) station.

    The station table is a small lookup (one row per station id), broadcast
    after a row-count check; trips whose station id is not in it -- or, for
    end stations, trips never docked -- form the NULL landmark row.  Busiest
    first.
    """
    ends = distinct_trips(trips, [F.col(station_col).alias("_trip_station")])
    cities = stations.select(F.col("station_id").alias("_station_id"), "landmark")
    joined = enrich(ends, cities, F.col("_trip_station") == F.col("_station_id"))
    return order_by(frequency(joined, ["landmark"], name="trips"),
                    F.col("trips").desc(), "landmark")


def station_name_drift(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Start-station names in trips that differ from the station table's current name.

    ``station_id, current_name, trip_name, trips``: one row per (id, exported
    name) pair whose name is not exactly the current one -- renamed stations,
    names with stray blanks, and ids missing from the table (NULL current
    name).  Trips are counted once per trip_id.
    """
    names = frequency(distinct_trips(trips, ["start_station_id", "start_station_name"]),
                      ["start_station_id", "start_station_name"], name="trips")
    current = stations.select(F.col("station_id").alias("_station_id"),
                              F.col("name").alias("current_name"))
    joined = enrich(names, current, F.col("start_station_id") == F.col("_station_id"))
    return (joined.where(~F.col("start_station_name").eqNullSafe(F.col("current_name")))
            .select(F.col("start_station_id").alias("station_id"), "current_name",
                    F.col("start_station_name").alias("trip_name"), "trips")
            .orderBy("station_id", "trip_name"))


# Duration bands: shorter than a commute, within the commute bounds, longer.
DURATION_BANDS = (("short", None, COMMUTE_MIN_SEC - 1),
                  ("commute_range", COMMUTE_MIN_SEC, COMMUTE_MAX_SEC),
                  ("long", COMMUTE_MAX_SEC + 1, None))


def duration_band() -> Column:
    """Band name of ``duration_sec`` (inclusive bounds as in :data:`DURATION_BANDS`)."""
    expr = None
    for name, lo, hi in DURATION_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("duration_sec") >= lo)
        if hi is not None:
            cond = cond & (F.col("duration_sec") <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def duration_profile(trips: DataFrame) -> DataFrame:
    """``subscriber_type, band, trips``: distinct trips per rider type and duration band.

    The bands are the commuter duration bounds (120 and 50,400 seconds
    inclusive), so the report shows how much of each rider type's traffic the
    commuter definition keeps out on duration alone.
    """
    df = distinct_trips(trips, ["subscriber_type", duration_band().alias("band")])
    return (frequency(df, ["subscriber_type", "band"], name="trips")
            .orderBy(F.col("subscriber_type").asc_nulls_last(), "band"))


def hourly_flow(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``station_id, hour_start, station_name, dockcount, departures, arrivals, balance`` per station and hour with traffic.

    ``balance`` is arrivals less departures up to and including the hour: a
    station that drains falls, one that fills up rises.  Stations are told apart
    by id.  A trip that never reached a station departs only.
    """
    rows = distinct_trips(trips, ["start_station_id", "start_date", "end_station_id", "end_date"])
    side = lambda which, out, back: F.struct(F.col(f"{which}_station_id").alias("station_id"), hour_start(f"{which}_date").alias("hour_start"),
                                             F.lit(out).alias("out"), F.lit(back).alias("back"))
    visits = rows.select(F.inline(F.array(side("start", 1, 0), side("end", 0, 1)))).where(F.col("station_id").isNotNull())
    hours = (visits.groupBy("station_id", "hour_start").agg(F.sum("out").alias("departures"), F.sum("back").alias("arrivals"))
             .withColumn("month", F.trunc("hour_start", "month")))
    flow = running_sum(hours, F.col("arrivals") - F.col("departures"), "balance", ["station_id"], "month", ["hour_start"])
    names = stations.select(F.col("station_id").alias("_id"), F.col("name").alias("station_name"), "dockcount")
    return (enrich(flow, names, F.col("station_id") == F.col("_id"))
            .select("station_id", "hour_start", "station_name", "dockcount", "departures", "arrivals", "balance"))


def relocations(trips: DataFrame) -> DataFrame:
    """Every move of a bike between two of its trips: where the next trip starts elsewhere than the last one ended.

    Columns ``bike_number, last_trip_id, next_trip_id, from_station_id,
    to_station_id, left_at, found_at``.  After a trip that never reached a
    station the bike's place is unknown, so no move is reported.
    """
    rows = distinct_trips(trips, ["bike_number", "start_date", "start_station_id", "end_station_id", "end_date"])
    rows = rows.select("bike_number", F.trunc("start_date", "month").alias("month"), "start_date", "start_station_id",
                       F.struct("trip_id", "end_station_id", "end_date").alias("trip"))
    rows = nearest(rows, "trip", "last", ["bike_number"], "month", ["start_date", "trip.trip_id"])
    return (rows.where(F.col("last.end_station_id") != F.col("start_station_id"))
            .select("bike_number", F.col("last.trip_id").alias("last_trip_id"), F.col("trip.trip_id").alias("next_trip_id"),
                    F.col("last.end_station_id").alias("from_station_id"), F.col("start_station_id").alias("to_station_id"),
                    F.col("last.end_date").alias("left_at"), F.col("start_date").alias("found_at")))
