"""Request routing: the game server's request log turned into topic events.

A request yields an event when its method is GET or HEAD and its path equals a
route exactly (case, trailing slash and query string all count).  The event
payload is a JSON object: ``event_type`` from the route, merged with every
request header under its logged name.  A header wins a clash (a header named
``event_type`` replaces the route's), and of repeated header names the last
one wins.

The route table is a small lookup: it is broadcast after its size is checked,
so the request log is never shuffled for the join.  Repeated log lines (same
``request_id``, identical rows) are dropped after the join, so only routed
requests reach the de-duplication exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.payloads import get_ignoring_case
from tessera.operators.relations import enrich

ROUTED_METHODS = ("GET", "HEAD")


def last_header_wins(headers: Column) -> Column:
    """Header map keeping, for each name, the value of its last occurrence."""
    named = F.filter(headers, lambda h: h["name"].isNotNull())
    kept = F.filter(named, lambda h, i: ~F.exists(F.slice(named, i + 2, F.size(named)),
                                                 lambda later: later["name"] == h["name"]))
    return F.map_from_entries(F.transform(kept, lambda h: F.struct(h["name"].alias("key"),
                                                                   h["value"].alias("value"))))


def build_payload(event_type: Column, headers: Column) -> Column:
    """``event_type`` merged with the header map, headers winning a clash."""
    header_map = last_header_wins(headers)
    base = F.map_filter(F.create_map(F.lit("event_type"), event_type),
                        lambda k, v: ~F.array_contains(F.map_keys(header_map), k))
    return F.map_concat(base, header_map)


def route_requests(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """``request_id, received_at, topic, event_type, host, payload`` for routed requests."""
    lookup = routes.select(F.col("path").alias("_route_path"),
                           F.col("event_type").alias("_route_event"), F.col("topic"))
    candidates = requests.where(F.col("method").isin(*ROUTED_METHODS))
    routed = (enrich(candidates, lookup, F.col("path") == F.col("_route_path"), how="inner")
              .select("request_id", "received_at", "topic", "_route_event", "headers")
              .distinct()
              .withColumn("_payload", build_payload(F.col("_route_event"), F.col("headers"))))
    return routed.select("request_id", "received_at", "topic",
                         F.col("_payload")["event_type"].alias("event_type"),
                         get_ignoring_case("_payload", "Host").alias("host"),
                         F.to_json("_payload").alias("payload"))
