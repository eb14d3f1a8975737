"""What players do over time: sessions, sales at the price of the day, memberships, and the fate of each message.

One player sends a large share of all events.  Reports that need a player's or
an item's events in order cut them into time slices (see ``operators.scans``),
so that no task has to hold all events of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.scans import nearest, running_sum
from tessera.plans.game import (CATALOG_LAYOUT, CATALOG_TOPICS, LEAVE_EVENT, PURCHASE_TOPICS, ROOT_EVENT, is_purchase,
                                parsed_events, purchases, valid_events)
from tessera.sources.messages import MESSAGE_KEY

HOUR, DAY = 3600, 86_400


def slice_of(timestamp: str, seconds: int) -> Column:
    """Number of the time slice, counted from the epoch, whatever the session's time zone."""
    return F.floor(F.unix_micros(timestamp) / (seconds * 1_000_000))


def player_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``host, session_start, session_end, events, purchases`` per session of a player.

    An event more than ``gap_minutes`` after the player's previous one starts a
    session.  Every event with a host counts: purchases, root-page hits, guild
    joins and leaves.

    Sessions are found within each hour first.  What is left of a player are a
    few partial sessions an hour, however many events they have, and those
    that lie close enough are merged.
    """
    gap = gap_minutes * 60 * 1_000_000
    events = (valid_events(messages, (*PURCHASE_TOPICS, "guilds")).where(F.col("host").isNotNull())
              .select(*MESSAGE_KEY, "host", "timestamp", ((F.col("topic") != "guilds") & is_purchase()).cast("int").alias("bought"))
              .distinct().withColumn("hour", slice_of("timestamp", HOUR)))

    def numbered(rows: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        """Number the sessions of each key; ``end`` never falls as ``start`` grows."""
        ordered = Window.partitionBy(*by).orderBy(start)
        late = F.unix_micros(start) - F.unix_micros(F.lag(end).over(ordered)) > gap
        return rows.withColumn("_new", F.coalesce(late, F.lit(False)).cast("int")).withColumn(
            "session", F.sum("_new").over(ordered))

    partial = numbered(events, ["host", "hour"], "timestamp", "timestamp").groupBy("host", "hour", "session").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("events"), F.sum("bought").alias("purchases"))
    return (numbered(partial, ["host"], "first", "last").groupBy("host", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("session"))


def catalog_history(catalog_messages: DataFrame) -> DataFrame:
    """Every distinct item record: ``category, item_name, timestamp, offset, partition, price``."""
    records = []
    for topic in CATALOG_TOPICS:
        category, name_key, _ = CATALOG_LAYOUT[topic]
        records.append(F.when(F.col("topic") == topic, F.struct(F.lit(category).alias("category"), F.col("payload")[name_key].alias("item_name"))))
    return (valid_events(catalog_messages, CATALOG_TOPICS)
            .select(F.coalesce(*records).alias("item"), "timestamp", "offset", "partition", F.col("payload")["Price"].try_cast("int").alias("price"))
            .select("item.*", "timestamp", "offset", "partition", "price").where(F.col("item_name").isNotNull()).distinct())


def daily_sales(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``sale_date, category, item_name, purchases, revenue`` per UTC day and item.

    A purchase costs what the latest record of its item said at that time, so a
    new price leaves earlier revenue alone.  Revenue is NULL where no price is
    known.  Purchases and price records are put in one time order per item, and
    the last price is carried on to the purchases, from slice to slice.
    """
    sold = purchases(messages, extra=["timestamp"]).select(
        F.col("topic").alias("category"), F.col("event_type").alias("item_name"), "timestamp", "offset", "partition",
        F.lit(None).cast("struct<price: int>").alias("record"), F.lit(1).alias("sold"))
    # A record counts from its own time on, so it comes before purchases of that time.
    records = catalog_history(catalog_messages).select(
        "category", "item_name", "timestamp", "offset", "partition", F.struct("price").alias("record"), F.lit(0).alias("sold"))
    rows = sold.unionByName(records).withColumn("hour", slice_of("timestamp", HOUR))
    rows = nearest(rows, F.col("record"), "known", ["category", "item_name"], "hour", ["timestamp", "sold", "offset", "partition"])
    date = F.date_from_unix_date(slice_of("timestamp", DAY).cast("int"))
    return (rows.where("sold = 1").groupBy(date.alias("sale_date"), "category", "item_name")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("known.price").cast("bigint").alias("revenue")))


def guild_history(messages: DataFrame) -> DataFrame:
    """``host, event_no, event, guild_name, event_at, member_until`` per guild join or leave.

    Events of a player are numbered in message order.  A join opens a
    membership beside those the player has; a leave ends all of them, so each
    join's ``member_until`` is the time of the next leave.
    """
    events = (valid_events(messages, ["guilds"]).where(F.col("event_type").isNotNull() & F.col("host").isNotNull())
              .select("host", "timestamp", "offset", "partition", "event_type").distinct().withColumn("hour", slice_of("timestamp", HOUR)))
    leaves = F.col("event_type") == LEAVE_EVENT
    scan = {"by": ["host"], "piece": "hour", "order": ["timestamp", "offset", "partition"]}
    rows = running_sum(events, F.lit(1), "event_no", **scan)
    rows = nearest(rows, F.when(leaves, F.col("timestamp")), "next_leave", **scan, following=True)
    return rows.select("host", F.col("event_no").cast("int").alias("event_no"), F.when(leaves, "leave").otherwise("join").alias("event"),
                       F.when(~leaves, F.col("event_type")).alias("guild_name"), F.col("timestamp").alias("event_at"),
                       F.when(~leaves, F.col("next_leave")).alias("member_until"))


def purchase_fates(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``topic, fate, messages``: every message on the purchase topics, billed or why not.

    The first of these that applies: ``null_value``, ``malformed``,
    ``no_event_type``, ``root_hit``, ``unknown_player``, ``unknown_item``
    (billed without a price), ``billed``.

    Messages are counted per player and item before players and items are
    looked up, so a busy player is a handful of rows by then.
    """
    event_type = F.col("event_type")
    fate = (F.when(F.col("empty"), "null_value").when(F.col("payload").isNull(), "malformed").when(event_type.isNull(), "no_event_type")
            .when(event_type == ROOT_EVENT, "root_hit"))
    rows = parsed_events(messages, PURCHASE_TOPICS, keep=[F.col("value").isNull().alias("empty")])
    counts = (rows.select(*MESSAGE_KEY, fate.alias("early"), "event_type", "host").distinct()
              .groupBy("topic", "early", "event_type", "host").agg(F.count(F.lit(1)).alias("n")))
    known_players = (valid_events(messages, ["players"]).select(F.col("payload")["Player_ID"].alias("player"))
                     .where(F.col("player").isNotNull()).distinct())
    items = catalog_history(catalog_messages).select("category", F.col("item_name").alias("item")).distinct()
    found = (counts.join(known_players, F.col("host") == F.col("player"), "left")
             .join(items, (F.col("topic") == F.col("category")) & (event_type == F.col("item")), "left"))
    late = F.when(F.col("player").isNull(), "unknown_player").when(F.col("item").isNull(), "unknown_item").otherwise("billed")
    return found.groupBy("topic", F.coalesce("early", late).alias("fate")).agg(F.sum("n").alias("messages"))
