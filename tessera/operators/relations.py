"""Joins and unions used to enrich events and attach them to entities.

Spark picks each join's strategy from the sizes it measures while running.
One entity (a player, a station) may own a large share of all events, so
:func:`attach_events` is written such that a hot entity's events can be split
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(events: DataFrame, dim: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Keep every event and add lookup attributes (NULL when unknown)."""
    return events.join(dim, on, how)


def attach_events(entities: DataFrame, events: DataFrame, entity_key: str, event_key: str) -> DataFrame:
    """``entities LEFT JOIN events ON entity_key = event_key`` on text keys, skew-safe.

    Entities with no event keep one row with NULL event columns.  The event
    columns must not share names with the entity columns.

    A left join cannot split the events of one entity, so the matches come
    from an inner join and the other entities from an anti join.
    """
    # Adaptive execution splits a join only where both sides are shuffled for it.  The
    # appended empty text keeps Spark from reusing a partitioning that the entities have.
    keyed = entities.withColumn("_entity", F.concat(F.col(entity_key), F.lit("")))
    matched = events.join(keyed, F.col(event_key) == F.col("_entity"), "inner").drop("_entity")
    seen = events.select(F.col(event_key).alias("_seen")).distinct()
    lonely = keyed.join(seen, F.col("_entity") == F.col("_seen"), "left_anti").drop("_entity")
    return matched.unionByName(lonely, allowMissingColumns=True)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; identical rows all survive."""
    return reduce(DataFrame.unionByName, dfs)


def latest_by_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = ("timestamp", "offset")) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``max_by`` is a partial aggregate, so a key republished many times still
    sends one candidate per map task through the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]),
                    F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col("_best")[c].alias(c) for c in others]))
