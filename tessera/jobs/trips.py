"""Trip jobs over ``bike_trips`` and their reference SQL.

The SQL constants are written in portable SQL over a view named
``bike_trips``; day numbers are Sunday 1 through Saturday 7 and sorting states
``NULLS LAST`` explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import trips as plan
from tessera.session import output_path, source_key
from tessera.sources.tables import read_table


def load(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "bike_trips")


# Distinct trips and the derived calendar fields every reference query uses;
# the SQL engine counts Sunday as day 0, hence the + 1.
TRIPS_CTE = """WITH t AS (
  SELECT *,
         CAST(dayofweek(start_date) AS INT) + 1 AS dow,
         hour(start_date) AS hr,
         hour(start_date) * 3600 + minute(start_date) * 60 + CAST(floor(second(start_date)) AS INT) AS sod
  FROM (SELECT DISTINCT * FROM bike_trips) d
)
"""

_COMMUTE = ("dow BETWEEN 2 AND 6 AND (sod BETWEEN 21600 AND 39599 OR sod BETWEEN 57600 AND 71999) "
            "AND duration_sec BETWEEN 120 AND 50400")


def trip_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the trips table (one row per trip_id) and return it as read back."""
    path = output_path(spark, "trips", source_key(source_dir))
    return plan.land_trips(spark, load(spark, source_dir), path)


TRIP_LOAD_SQL = "SELECT DISTINCT * FROM bike_trips"


def trips_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of distinct trips."""
    return plan.trip_count(load(spark, source_dir))


TRIPS_COUNT_SQL = "SELECT CAST(count(DISTINCT trip_id) AS BIGINT) AS trips FROM bike_trips"


def trips_time_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest start and latest end."""
    return plan.trip_time_span(load(spark, source_dir))


TRIPS_TIME_SPAN_SQL = ("SELECT min(start_date) AS first_start, max(end_date) AS last_end "
                       "FROM bike_trips")


def trips_fleet_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct bikes."""
    return plan.fleet_size(load(spark, source_dir))


TRIPS_FLEET_SIZE_SQL = "SELECT CAST(count(DISTINCT bike_number) AS BIGINT) AS bikes FROM bike_trips"


def trips_fleet_size_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct bikes (within a few percent)."""
    return plan.fleet_size_estimate(load(spark, source_dir))


def trips_subscriber_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips taken by subscribers."""
    return plan.rider_count(load(spark, source_dir), "Subscriber")


TRIPS_SUBSCRIBER_COUNT_SQL = (TRIPS_CTE + "SELECT CAST(count(*) AS BIGINT) AS trips FROM t "
                              "WHERE subscriber_type = 'Subscriber'")


def trips_by_start_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per start station, busiest first."""
    return plan.station_frequency(load(spark, source_dir), "start_station_name")


TRIPS_BY_START_STATION_SQL = (TRIPS_CTE + "SELECT start_station_name, CAST(count(*) AS BIGINT) AS frequency "
                              "FROM t GROUP BY 1 ORDER BY frequency DESC, start_station_name NULLS LAST")


def trips_by_end_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per end station, busiest first; trips never docked form the NULL row."""
    return plan.station_frequency(load(spark, source_dir), "end_station_name")


TRIPS_BY_END_STATION_SQL = (TRIPS_CTE + "SELECT end_station_name, CAST(count(*) AS BIGINT) AS frequency "
                            "FROM t GROUP BY 1 ORDER BY frequency DESC, end_station_name NULLS LAST")


def trips_by_daypart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Morning and afternoon trip counts."""
    return plan.daypart_counts(load(spark, source_dir))


TRIPS_BY_DAYPART_SQL = (TRIPS_CTE + "SELECT CAST(count(*) FILTER (WHERE sod BETWEEN 18000 AND 43199) AS BIGINT) AS morning, "
                        "CAST(count(*) FILTER (WHERE sod BETWEEN 43200 AND 64799) AS BIGINT) AS afternoon FROM t")


def trips_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per day of the week, Sunday 1."""
    return plan.trips_by_day(load(spark, source_dir))


TRIPS_BY_DAY_SQL = (TRIPS_CTE + "SELECT CAST(dow AS INT) AS day, CAST(count(*) AS BIGINT) AS frequency "
                    "FROM t GROUP BY 1 ORDER BY 1")


def trips_subscriber_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber trips per day of the week."""
    return plan.trips_by_day(load(spark, source_dir), "Subscriber")


TRIPS_SUBSCRIBER_BY_DAY_SQL = (TRIPS_CTE + "SELECT CAST(dow AS INT) AS day, CAST(count(*) AS BIGINT) AS frequency "
                               "FROM t WHERE subscriber_type = 'Subscriber' GROUP BY 1 ORDER BY 1")


def trips_customer_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casual-customer trips per day of the week."""
    return plan.trips_by_day(load(spark, source_dir), "Customer")


TRIPS_CUSTOMER_BY_DAY_SQL = (TRIPS_CTE + "SELECT CAST(dow AS INT) AS day, CAST(count(*) AS BIGINT) AS frequency "
                             "FROM t WHERE subscriber_type = 'Customer' GROUP BY 1 ORDER BY 1")


def trips_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per start hour, busiest first."""
    return plan.trips_by_hour(load(spark, source_dir))


TRIPS_BY_HOUR_SQL = (TRIPS_CTE + "SELECT CAST(hr AS INT) AS hour, CAST(count(*) AS BIGINT) AS frequency "
                     "FROM t GROUP BY 1 ORDER BY frequency DESC, hour")


def trips_weekday_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday trips per start hour, busiest first."""
    return plan.trips_by_hour(load(spark, source_dir), weekdays_only=True)


TRIPS_WEEKDAY_BY_HOUR_SQL = (TRIPS_CTE + "SELECT CAST(hr AS INT) AS hour, CAST(count(*) AS BIGINT) AS frequency "
                             "FROM t WHERE dow BETWEEN 2 AND 6 GROUP BY 1 ORDER BY frequency DESC, hour")


def trips_subscriber_weekday_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber weekday trips per start hour, busiest first."""
    return plan.trips_by_hour(load(spark, source_dir), weekdays_only=True, rider_type="Subscriber")


TRIPS_SUBSCRIBER_WEEKDAY_BY_HOUR_SQL = (
    TRIPS_CTE + "SELECT CAST(hr AS INT) AS hour, CAST(count(*) AS BIGINT) AS frequency FROM t "
    "WHERE dow BETWEEN 2 AND 6 AND subscriber_type = 'Subscriber' GROUP BY 1 ORDER BY frequency DESC, hour")


def trips_weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday trips per start hour in hour order (histogram data)."""
    return plan.trips_by_hour(load(spark, source_dir), weekdays_only=True, hour_order=True)


TRIPS_WEEKDAY_HOUR_PROFILE_SQL = (TRIPS_CTE + "SELECT CAST(hr AS INT) AS hour, CAST(count(*) AS BIGINT) AS frequency "
                                  "FROM t WHERE dow BETWEEN 2 AND 6 GROUP BY 1 ORDER BY hour")


def _routes_sql(where: str, k: int) -> str:
    return (TRIPS_CTE + "SELECT start_station_name, end_station_name, CAST(count(*) AS BIGINT) AS trip_freq "
            f"FROM t WHERE {where} GROUP BY 1, 2 ORDER BY trip_freq DESC, "
            f"start_station_name NULLS LAST, end_station_name NULLS LAST LIMIT {k}")


def trips_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest directed station pairs."""
    return plan.top_routes(load(spark, source_dir), 5)


TRIPS_TOP_ROUTES_SQL = _routes_sql("TRUE", 5)


def trips_weekend_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest routes on weekends."""
    return plan.weekend_top_routes(load(spark, source_dir), 5)


TRIPS_WEEKEND_TOP_ROUTES_SQL = _routes_sql("dow IN (1, 7)", 5)


def trips_weekend_top10_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest routes on weekends."""
    return plan.weekend_top_routes(load(spark, source_dir), 10)


TRIPS_WEEKEND_TOP10_ROUTES_SQL = _routes_sql("dow IN (1, 7)", 10)


def trips_subscriber_weekday_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest routes for subscribers on weekdays."""
    return plan.weekday_rider_top_routes(load(spark, source_dir), "Subscriber", 5)


TRIPS_SUBSCRIBER_WEEKDAY_TOP_ROUTES_SQL = _routes_sql(
    "subscriber_type = 'Subscriber' AND dow BETWEEN 2 AND 6", 5)


def trips_customer_weekday_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest routes for casual customers on weekdays."""
    return plan.weekday_rider_top_routes(load(spark, source_dir), "Customer", 5)


TRIPS_CUSTOMER_WEEKDAY_TOP_ROUTES_SQL = _routes_sql(
    "subscriber_type = 'Customer' AND dow BETWEEN 2 AND 6", 5)


def trips_commuter_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busiest commuter routes."""
    return plan.commuter_top_routes(load(spark, source_dir), 5)


TRIPS_COMMUTER_TOP_ROUTES_SQL = _routes_sql(_COMMUTE, 5)


def trips_round_trip_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that end where they started."""
    return plan.round_trip_count(load(spark, source_dir))


TRIPS_ROUND_TRIP_COUNT_SQL = (TRIPS_CTE + "SELECT CAST(count(*) AS BIGINT) AS trip_freq FROM t "
                              "WHERE start_station_name = end_station_name")


def trips_round_trips_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Round trips per station, busiest first."""
    return plan.round_trips_by_station(load(spark, source_dir))


TRIPS_ROUND_TRIPS_BY_STATION_SQL = (
    TRIPS_CTE + "SELECT start_station_name, CAST(count(*) AS BIGINT) AS trip_freq FROM t "
    "WHERE start_station_name = end_station_name GROUP BY 1 ORDER BY trip_freq DESC, start_station_name")


def trips_commuter_subscriber_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commuter trips taken by subscribers."""
    return plan.commuter_subscriber_count(load(spark, source_dir))


TRIPS_COMMUTER_SUBSCRIBER_COUNT_SQL = (TRIPS_CTE + "SELECT CAST(count(*) AS BIGINT) AS trip_freq FROM t "
                                       f"WHERE {_COMMUTE} AND subscriber_type = 'Subscriber'")


def trips_commuter_subscriber_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of commuter trips taken by subscribers, in percent."""
    return plan.commuter_subscriber_share(load(spark, source_dir))


TRIPS_COMMUTER_SUBSCRIBER_SHARE_SQL = (
    TRIPS_CTE + "SELECT subscriber_trips, commuter_trips, "
    "CASE WHEN commuter_trips = 0 THEN NULL ELSE 100.0 * subscriber_trips / commuter_trips END AS pct FROM ("
    "SELECT CAST(count(*) FILTER (WHERE subscriber_type = 'Subscriber') AS BIGINT) AS subscriber_trips, "
    f"CAST(count(*) AS BIGINT) AS commuter_trips FROM t WHERE {_COMMUTE}) c")


def trips_station_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips from or to the busiest hub per named weekday, Sunday first."""
    return plan.station_by_day(load(spark, source_dir), plan.DEFAULT_STATION)


TRIPS_STATION_BY_DAY_SQL = (
    TRIPS_CTE + "SELECT CAST(dow AS INT) AS day, dayname(min(start_date)) AS day_name, "
    "CAST(count(*) AS BIGINT) AS trip_freq FROM t "
    "WHERE start_station_name = 'Harborgate Transit Hall' OR end_station_name = 'Harborgate Transit Hall' "
    "GROUP BY 1 ORDER BY 1")


def trips_weekend_by_rider_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend trips per rider type."""
    return plan.weekend_by_rider_type(load(spark, source_dir))


TRIPS_WEEKEND_BY_RIDER_TYPE_SQL = (TRIPS_CTE + "SELECT subscriber_type, CAST(count(*) AS BIGINT) AS trip_freq "
                                   "FROM t WHERE dow IN (1, 7) GROUP BY 1")


def trips_by_landmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per city of the start station, busiest first."""
    return plan.trips_by_landmark(load(spark, source_dir),
                                  read_table(spark, source_dir, "bike_stations"))


TRIPS_BY_LANDMARK_SQL = (
    TRIPS_CTE + "SELECT s.landmark, CAST(count(*) AS BIGINT) AS trips FROM t "
    "LEFT JOIN bike_stations s ON t.start_station_id = s.station_id "
    "GROUP BY 1 ORDER BY trips DESC, landmark NULLS LAST")


def trips_by_end_landmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per city of the end station, busiest first; undocked trips form the NULL row."""
    return plan.trips_by_landmark(load(spark, source_dir),
                                  read_table(spark, source_dir, "bike_stations"), "end_station_id")


TRIPS_BY_END_LANDMARK_SQL = (
    TRIPS_CTE + "SELECT s.landmark, CAST(count(*) AS BIGINT) AS trips FROM t "
    "LEFT JOIN bike_stations s ON t.end_station_id = s.station_id "
    "GROUP BY 1 ORDER BY trips DESC, landmark NULLS LAST")


def station_name_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported start-station names that differ from the stations' current names."""
    return plan.station_name_drift(load(spark, source_dir),
                                   read_table(spark, source_dir, "bike_stations"))


STATION_NAME_DRIFT_SQL = (
    TRIPS_CTE + "SELECT t.start_station_id AS station_id, s.name AS current_name, "
    "t.start_station_name AS trip_name, CAST(count(*) AS BIGINT) AS trips FROM t "
    "LEFT JOIN bike_stations s ON t.start_station_id = s.station_id "
    "WHERE s.name IS DISTINCT FROM t.start_station_name GROUP BY 1, 2, 3 ORDER BY 1, 3")


def trips_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per rider type and duration band (short, commute range, long)."""
    return plan.duration_profile(load(spark, source_dir))


TRIPS_DURATION_PROFILE_SQL = (
    TRIPS_CTE + "SELECT subscriber_type, CASE WHEN duration_sec < 120 THEN 'short' "
    "WHEN duration_sec <= 50400 THEN 'commute_range' ELSE 'long' END AS band, "
    "CAST(count(*) AS BIGINT) AS trips FROM t GROUP BY 1, 2 "
    "ORDER BY subscriber_type NULLS LAST, band")


def station_hourly_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and running balance per station and hour."""
    return plan.hourly_flow(load(spark, source_dir), read_table(spark, source_dir, "bike_stations"))


STATION_HOURLY_FLOW_SQL = """WITH t AS (SELECT DISTINCT trip_id, start_date, start_station_id, end_date, end_station_id FROM bike_trips),
v AS (SELECT start_station_id AS station_id, date_trunc('hour', start_date) AS hour_start, 1 AS o, 0 AS i FROM t
      UNION ALL SELECT end_station_id, date_trunc('hour', end_date), 0, 1 FROM t WHERE end_station_id IS NOT NULL),
h AS (SELECT station_id, hour_start, sum(o) AS departures, sum(i) AS arrivals FROM v GROUP BY ALL)
SELECT h.station_id, CAST(hour_start AS TIMESTAMP) AS hour_start, s.name AS station_name, s.dockcount, CAST(departures AS BIGINT) AS departures,
       CAST(arrivals AS BIGINT) AS arrivals, CAST(sum(arrivals - departures) OVER (PARTITION BY h.station_id ORDER BY hour_start) AS BIGINT) AS balance
FROM h LEFT JOIN bike_stations s ON s.station_id = h.station_id"""


def bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every move of a bike between stations without a trip."""
    return plan.relocations(load(spark, source_dir))


BIKE_RELOCATIONS_SQL = """WITH t AS (SELECT DISTINCT trip_id, bike_number, start_date, start_station_id, end_date, end_station_id FROM bike_trips),
p AS (SELECT *, lag(trip_id) OVER w AS last_trip_id, lag(end_station_id) OVER w AS from_station_id, lag(end_date) OVER w AS left_at
      FROM t WINDOW w AS (PARTITION BY bike_number ORDER BY start_date, trip_id))
SELECT bike_number, last_trip_id, trip_id AS next_trip_id, from_station_id, start_station_id AS to_station_id, left_at, start_date AS found_at
FROM p WHERE from_station_id <> start_station_id"""
