"""In-game purchase analysis over game and catalog topics.

Inputs are message envelopes from two exports:

* game topics ``swords``, ``shields``, ``potions`` (purchases; ``swords`` also
  carries ``default`` root-page hits), ``guilds`` (joins and leaves) and
  ``players`` (player records, republished when they change);
* catalog topics ``swords_md``, ``shields_md``, ``potions_md`` (item records,
  republished when a price changes).

A message is ``(topic, partition, offset)`` and exports may repeat it as an
identical row.  Payloads are parsed on the map side to ``map<string,string>``
(keys keep their case, ``Host`` is looked up in any case, text that is not a
JSON object gives NULL); each query then projects the few scalar fields it
needs, with the message key, and drops repeats with ``distinct()`` -- a hash
aggregate whose exchange carries those fields only, not the payload bytes.

Dimensions keep their latest record (greatest timestamp, then offset) per
player id or per (category, item name); ``max_by`` is indifferent to repeats.
Items are identified by category and name: potions reuse shield inventory ids.

Billing follows the reports' definition: players with each guild they joined
(a player in two guilds bills every purchase to both), attached to every
purchase whose host is the player.  The row-level table uses a skew-safe left
join.  The aggregates never build those rows: they combine one-row-per-player
totals (joins per player, spend per player), which is the same arithmetic and
keeps a player who makes a large share of all purchases from funnelling them
through a single join task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.payloads import (get_ignoring_case, json_objects, normalize_payload, override_fields,
                                        payload_map, utc_text)
from tessera.operators.metrics import approx_distinct_count, average_by, percent, total_by
from tessera.operators.ranking import bottom_k, rank_within, top_k
from tessera.operators.relations import attach_events, enrich, latest_by_key
from tessera.sources.messages import MESSAGE_KEY, as_text, decode_messages

PURCHASE_TOPICS = ("swords", "shields", "potions")
GAME_TOPICS = ("swords", "shields", "potions", "guilds", "players")
CATALOG_TOPICS = ("swords_md", "shields_md", "potions_md")
ALL_TOPICS = GAME_TOPICS + CATALOG_TOPICS
ROOT_EVENT = "default"
LEAVE_EVENT = "leave_guild"
PLAYER_KEYS = ["player_id", "player_name", "player_location"]
DEFAULT_MASK = {"User-Agent": "redacted", "source": "game"}

# Catalog topic -> (category, name key, attribute keys in published order).
CATALOG_LAYOUT = {
    "swords_md": ("swords", "Sword_Name",
                  ["Inventory_ID", "Price", "Sword_Length", "Sword_Name", "Sword_Type", "Sword_Weight"]),
    "shields_md": ("shields", "Shield_Name",
                   ["Inventory_ID", "Price", "Shield_Category", "Shield_Name", "Shield_Weight"]),
    "potions_md": ("potions", "Potion_Name", ["Inventory_ID", "Potion_Name", "Price"]),
}
CATEGORY_TOPIC = {category: topic for topic, (category, _, _) in CATALOG_LAYOUT.items()}
# Payload keys carried into the unified catalog's kind, length and weight columns.
UNIFIED_ATTRIBUTES = {
    "swords_md": ("Sword_Type", "Sword_Length", "Sword_Weight"),
    "shields_md": ("Shield_Category", None, "Shield_Weight"),
    "potions_md": (None, None, None),
}


def _price(text: Column) -> Column:
    """Published price text to int; NULL when it is not a whole number."""
    return text.try_cast("int")


# --------------------------------------------------------------------------
# Events and dimensions
# --------------------------------------------------------------------------

def parsed_events(messages: DataFrame, topics: Sequence[str] | None = None, keep: Sequence[Column] = ()) -> DataFrame:
    """Messages with their parsed payload; repeats are still present, and ``keep`` adds columns of the envelope.

    Columns: ``topic, partition, offset, timestamp, raw, payload`` (string map,
    NULL unless the value is a JSON object), ``event_type`` (exact key) and
    ``host`` (key ``Host`` in any case).  The topic filter reaches the scan.
    Messages read from an archive bring their parsed payload along.
    """
    df = messages if topics is None else messages.where(F.col("topic").isin(*topics))
    # Bytes that are not valid UTF-8 decode to NULL, so they never parse.
    parsed = (decode_messages(df, keep=[*MESSAGE_KEY, *keep, "payload"]) if "payload" in df.columns
              else decode_messages(df, keep=[*MESSAGE_KEY, *keep]).select("*", F.explode_outer(json_objects("raw")).alias("payload")))
    return (parsed
            .withColumn("event_type", F.col("payload")["event_type"])
            .withColumn("host", get_ignoring_case("payload", "Host")))


def valid_events(messages: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Parsed events whose value is a JSON object (repeats still present)."""
    return parsed_events(messages, topics).where(F.col("payload").isNotNull())


def is_purchase(root_hits_on: Sequence[str] = ("swords",)) -> Column:
    """True for events with an ``event_type``, but for root-page hits on the given topics.

    The web server sends root-page hits to the sword topic.  Ledgers leave them
    out there; billing leaves them out wherever they turn up.
    """
    event_type = F.col("event_type")
    return event_type.isNotNull() & ~(F.col("topic").isin(*root_hits_on) & (event_type == ROOT_EVENT))


def purchases(messages: DataFrame, topics: Sequence[str] = PURCHASE_TOPICS, extra: Sequence[Column | str] = (),
              root_hits_on: Sequence[str] = ("swords",)) -> DataFrame:
    """Distinct purchase messages: ``topic, partition, offset, event_type, host`` and ``extra``."""
    rows = (valid_events(messages, topics).where(is_purchase(root_hits_on))
            .select(*MESSAGE_KEY, "event_type", "host", *extra))
    return rows.distinct()


def sword_purchases(messages: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, event_type, host`` of sword purchases."""
    return (purchases(messages, ["swords"], extra=["timestamp"])
            .select("partition", "offset", "timestamp", "event_type", "host"))


def default_hits(messages: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, host, user_agent`` of root-page hits."""
    rows = (valid_events(messages, ["swords"]).where(F.col("event_type") == ROOT_EVENT)
            .select("partition", "offset", "timestamp", "host",
                    F.col("payload")["User-Agent"].alias("user_agent")))
    return rows.distinct()


def guild_joins(messages: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, guild_name, host`` of distinct guild joins.

    A leave does not end an earlier membership; it is simply not a join.
    """
    rows = (valid_events(messages, ["guilds"])
            .where(F.col("event_type").isNotNull() & (F.col("event_type") != LEAVE_EVENT))
            .select("partition", "offset", "timestamp",
                    F.col("event_type").alias("guild_name"), "host"))
    return rows.distinct()


def players(messages: DataFrame) -> DataFrame:
    """Latest record per player: player keys, ``updated_at`` and ``source_offset``.

    The payload's ``Guild_Name`` is not carried; guilds come from join events.
    """
    records = (valid_events(messages, ["players"])
               .select(F.col("payload")["Player_ID"].alias("player_id"),
                       F.col("payload")["Player_Name"].alias("player_name"),
                       F.col("payload")["Player_location"].alias("player_location"),
                       "timestamp", "offset")
               .where(F.col("player_id").isNotNull()))
    latest = latest_by_key(records, ["player_id"], ("timestamp", "offset"))
    return latest.select(*PLAYER_KEYS, F.col("timestamp").alias("updated_at"),
                         F.col("offset").alias("source_offset"))


def catalog_records(catalog_messages: DataFrame, topic: str) -> DataFrame:
    """Latest record per item name of one catalog topic, fields in lower case.

    Columns: the topic's attribute keys lower-cased (text as published),
    ``timestamp`` and ``offset`` of the winning message.
    """
    _, name_key, keys = CATALOG_LAYOUT[topic]
    records = (valid_events(catalog_messages, [topic])
               .select(*[F.col("payload")[k].alias(k.lower()) for k in keys], "timestamp", "offset")
               .where(F.col(name_key.lower()).isNotNull()))
    latest = latest_by_key(records, [name_key.lower()], ("timestamp", "offset"))
    return latest.select(*[k.lower() for k in keys], "timestamp", "offset")


def _by_topic(values: Mapping[str, Column]) -> Column:
    """``CASE topic WHEN t THEN values[t] ... END``."""
    expr = None
    for topic, value in values.items():
        cond = F.col("topic") == topic
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def catalog(catalog_messages: DataFrame) -> DataFrame:
    """One current row per (category, item name) across the three catalogs.

    Columns: ``category, item_name, inventory_id, item_kind, item_length,
    item_weight, price, updated_at, source_offset``.  One scan of the three
    catalog topics and one latest-record aggregate on (category, name).
    """
    payload = F.col("payload")

    def field(position: int) -> Column:
        def value(topic: str) -> Column:
            key = UNIFIED_ATTRIBUTES[topic][position]
            return payload[key] if key else F.lit(None).cast("string")
        return _by_topic({t: value(t) for t in CATALOG_TOPICS})

    category = _by_topic({t: F.lit(CATALOG_LAYOUT[t][0]) for t in CATALOG_TOPICS})
    item_name = _by_topic({t: payload[CATALOG_LAYOUT[t][1]] for t in CATALOG_TOPICS})
    records = (valid_events(catalog_messages, CATALOG_TOPICS)
               .select(category.alias("category"), item_name.alias("item_name"),
                       payload["Inventory_ID"].alias("inventory_id"), field(0).alias("item_kind"),
                       field(1).alias("item_length"), field(2).alias("item_weight"),
                       payload["Price"].alias("price"), "timestamp", "offset")
               .where(F.col("item_name").isNotNull()))
    latest = latest_by_key(records, ["category", "item_name"], ("timestamp", "offset"))
    return latest.select("category", "item_name", "inventory_id", "item_kind", "item_length",
                         "item_weight", _price(F.col("price")).alias("price"),
                         F.col("timestamp").alias("updated_at"),
                         F.col("offset").alias("source_offset"))


# --------------------------------------------------------------------------
# Pricing and billing
# --------------------------------------------------------------------------

def priced_purchases(messages: DataFrame, catalog_messages: DataFrame, topics: Sequence[str] = PURCHASE_TOPICS,
                     root_hits_on: Sequence[str] = ("swords",)) -> DataFrame:
    """``host, item_name, price`` per purchase, matched within its own category.

    One scan of the purchase topics and one join with the current catalog on
    ``(category, exact name)``; unknown items keep their row with NULL name
    and price.
    """
    items = (catalog(catalog_messages).where(F.col("category").isin(*topics))
             .select(F.col("category").alias("_category"), "item_name", "price"))
    bought = purchases(messages, topics, root_hits_on=root_hits_on)
    on = (F.col("topic") == F.col("_category")) & (F.col("event_type") == F.col("item_name"))
    return enrich(bought, items, on).select("host", "item_name", "price")


def priced(messages: DataFrame, catalog_messages: DataFrame, category: str) -> DataFrame:
    """One category's ledger: ``host, item_name, price`` per purchase."""
    return priced_purchases(messages, catalog_messages, [category])


def all_prices(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """Every priced purchase across the three categories; repeats of an item all kept."""
    return priced_purchases(messages, catalog_messages, PURCHASE_TOPICS)


def billed_purchases(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """The priced purchases that are billed: no root-page hits on any topic."""
    return priced_purchases(messages, catalog_messages, PURCHASE_TOPICS, root_hits_on=PURCHASE_TOPICS)


def players_full(messages: DataFrame) -> DataFrame:
    """Every player with each guild joined (NULL guild for players without joins)."""
    joins = guild_joins(messages).select(F.col("host").alias("_join_host"), "guild_name")
    return (attach_events(players(messages).select(*PLAYER_KEYS), joins, "player_id", "_join_host")
            .select(*PLAYER_KEYS, "guild_name"))


def billings(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """One row per player, guild join and purchase; the base of the billing reports."""
    ledger = billed_purchases(messages, catalog_messages).withColumnRenamed("host", "_buyer")
    return (attach_events(players_full(messages), ledger, "player_id", "_buyer")
            .select(*PLAYER_KEYS, "guild_name", "item_name", "price"))


def host_activity(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``_host, joins, spend, priced, bought`` per host, from one pass over the events.

    Guild joins and purchases come from a single scan of their topics and a
    single de-duplication; purchases are priced by a join with the current
    catalog.  The per-host aggregate uses
    only counts and sums, so it is a hash aggregate, partial on the map side:
    a host with a large share of all events sends one row per task through
    the shuffle.

    ``joins`` counts guild joins; ``spend`` and ``priced`` are the sum and
    count of known prices; ``bought`` counts all purchases.
    """
    topics = (*PURCHASE_TOPICS, "guilds")
    rows = (valid_events(messages, topics).where(F.col("event_type").isNotNull())
                 .select(*MESSAGE_KEY, "event_type", "host")).distinct()
    return activity_totals(rows, catalog(catalog_messages))


def activity_totals(events: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`host_activity` from distinct events (``topic, event_type, host``) and current items (``category, item_name, price``)."""
    items = items.select(F.col("category").alias("_category"), F.col("item_name").alias("_item"), "price")
    priced_rows = enrich(events, items, (F.col("topic") == F.col("_category"))
                         & (F.col("event_type") == F.col("_item")))
    is_join = (F.col("topic") == "guilds") & (F.col("event_type") != LEAVE_EVENT)
    bought = F.col("topic").isin(*PURCHASE_TOPICS) & is_purchase(PURCHASE_TOPICS)
    price = F.when(bought, F.col("price"))
    return (priced_rows.groupBy(F.col("host").alias("_host"))
            .agg(F.count_if(is_join).alias("joins"),
                 F.sum(price).cast("bigint").alias("spend"),
                 F.count(price).alias("priced"),
                 F.count_if(bought).alias("bought")))


def spend_per_host(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``_spender, spend, priced, bought``: sum and count of prices, and all purchases.

    A partial aggregate: a host with a large share of purchases sends one row
    per map task through the shuffle.
    """
    return (billed_purchases(messages, catalog_messages).groupBy(F.col("host").alias("_spender"))
            .agg(F.sum("price").cast("bigint").alias("spend"),
                 F.count("price").alias("priced"),
                 F.count(F.lit(1)).alias("bought")))


def player_totals(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """One row per player: keys, ``joins``, ``spend``, ``priced`` and ``bought``.

    The join has one row per key on each side, so no key can skew it.
    """
    return with_totals(players(messages), host_activity(messages, catalog_messages))


def with_totals(known_players: DataFrame, activity: DataFrame) -> DataFrame:
    """Each player with the totals of their host, zero or NULL for those without events."""
    return (known_players.select(*PLAYER_KEYS)
            .join(activity, F.col("player_id") == F.col("_host"), "left")
            .select(*PLAYER_KEYS, F.coalesce("joins", F.lit(0)).alias("joins"), "spend",
                    F.coalesce("priced", F.lit(0)).alias("priced"),
                    F.coalesce("bought", F.lit(0)).alias("bought")))


MEMBERSHIPS = ("all", "latest")


def billed_spend(membership: str = "all") -> Column:
    """A player's billed total.

    ``all`` (the reports' rule): spend once per guild join, once without
    joins.  ``latest``: every purchase once, whatever the number of joins.
    """
    if membership not in MEMBERSHIPS:
        raise ValueError(f"membership must be one of {MEMBERSHIPS}, not {membership!r}")
    factor = F.greatest(F.col("joins"), F.lit(1)) if membership == "all" else F.lit(1)
    return F.when(F.col("priced") > 0, F.col("spend") * factor).cast("bigint")


def bill_by_player(messages: DataFrame, catalog_messages: DataFrame,
                   membership: str = "all") -> DataFrame:
    """``player_id, player_name, player_location, total_bill`` over billing rows."""
    return player_totals(messages, catalog_messages).select(
        *PLAYER_KEYS, billed_spend(membership).alias("total_bill"))


def avg_purchase_by_player(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``player_id, player_name, player_location, average_purchase_cost`` (2 places, half up).

    Repeating a player's purchases once per join leaves the mean unchanged, so
    guilds are not read.
    """
    averages = average_by(billed_purchases(messages, catalog_messages), ["host"], "price", "average_purchase_cost")
    return (players(messages).join(averages, F.col("player_id") == F.col("host"), "left")
            .select(*PLAYER_KEYS, "average_purchase_cost"))


def bill_by_guild(messages: DataFrame, catalog_messages: DataFrame,
                  membership: str = "all") -> DataFrame:
    """``guild_name, total_bill``; players without joins form the NULL guild.

    ``membership='latest'`` bills each player's purchases once, to the guild
    they joined last.
    """
    totals = player_totals(messages, catalog_messages)
    if membership == "latest":
        memberships = latest_guild(messages).withColumnRenamed("_member", "_guild_member")
    elif membership == "all":
        memberships = guild_joins(messages).select(F.col("host").alias("_guild_member"), "guild_name")
    else:
        raise ValueError(f"membership must be one of {MEMBERSHIPS}, not {membership!r}")
    return guild_totals(totals, memberships)


def guild_totals(totals: DataFrame, memberships: DataFrame) -> DataFrame:
    """``guild_name, total_bill`` from player totals and one row per membership (``_guild_member, guild_name``)."""
    members = (memberships
               .join(totals.where(F.col("joins") > 0),
                     F.col("_guild_member") == F.col("player_id"), "inner")
               .select("guild_name", "spend", "priced"))
    loners = totals.where(F.col("joins") == 0).select(
        F.lit(None).cast("string").alias("guild_name"), "spend", "priced")
    return total_by(members.unionByName(loners), ["guild_name"],
                    F.when(F.col("priced") > 0, F.col("spend")), "total_bill")


def billing_row_count(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``all_events``: number of billing rows, without building them."""
    rows = F.greatest(F.col("joins"), F.lit(1)) * F.greatest(F.col("bought"), F.lit(1))
    return player_totals(messages, catalog_messages).agg(
        F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("all_events"))


def spend_extremes(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``extreme, player keys, total_bill`` for every top and bottom spender, ties included.

    One pass finds both bounds; the one-row result becomes two labelled rows
    (``highest``, ``lowest``) that are broadcast into an equi-join on the
    bill, so a player on both bounds appears under both.
    """
    bills = bill_by_player(messages, catalog_messages).where(F.col("total_bill").isNotNull())
    bounds = (bills.agg(F.max("total_bill").alias("_hi"), F.min("total_bill").alias("_lo"))
              .select(F.explode(F.array(
                  F.struct(F.lit("highest").alias("extreme"), F.col("_hi").alias("_bound")),
                  F.struct(F.lit("lowest").alias("extreme"), F.col("_lo").alias("_bound")))).alias("b"))
              .select("b.extreme", "b._bound")
              .where(F.col("_bound").isNotNull()))
    return (bills.join(F.broadcast(bounds), F.col("total_bill") == F.col("_bound"), "inner")
            .select("extreme", *PLAYER_KEYS, "total_bill"))


def guild_spend_gap(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``guild_name, total_bill, pct_over_lowest`` for guilds with spend.

    The lowest bill is a one-row aggregate, broadcast into an equi-join on a
    constant key.
    """
    bills = bill_by_guild(messages, catalog_messages).where(
        F.col("guild_name").isNotNull() & F.col("total_bill").isNotNull())
    lowest = bills.agg(F.min("total_bill").alias("_lowest")).withColumn("_one", F.lit(1))
    return (bills.withColumn("_one", F.lit(1)).join(F.broadcast(lowest), "_one", "inner")
            .select("guild_name", "total_bill",
                    F.when(F.col("_lowest") != 0,
                           percent(F.col("total_bill") - F.col("_lowest"), F.col("_lowest")))
                    .alias("pct_over_lowest")))


def latest_guild(messages: DataFrame) -> DataFrame:
    """``_member, guild_name``: each player's most recent join (ties to the greater name)."""
    return (guild_joins(messages).groupBy(F.col("host").alias("_member"))
            .agg(F.max_by("guild_name", F.struct("timestamp", "guild_name")).alias("guild_name")))


def bill_by_player_latest_guild(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``player_id, guild_name, total_bill``: each purchase billed once, latest guild only."""
    return (players(messages).select("player_id")
            .join(latest_guild(messages), F.col("player_id") == F.col("_member"), "left")
            .join(spend_per_host(messages, catalog_messages),
                  F.col("player_id") == F.col("_spender"), "left")
            .select("player_id", "guild_name",
                    F.when(F.col("priced") > 0, F.col("spend")).cast("bigint").alias("total_bill")))


# --------------------------------------------------------------------------
# Item popularity
# --------------------------------------------------------------------------

def item_details(messages: DataFrame, catalog_messages: DataFrame, category: str) -> DataFrame:
    """``host`` and the matched catalog record (lower-case fields, catalog ``timestamp``)."""
    topic = CATEGORY_TOPIC[category]
    name_key = CATALOG_LAYOUT[topic][1].lower()
    keys = [k.lower() for k in CATALOG_LAYOUT[topic][2]]
    items = catalog_records(catalog_messages, topic).drop("offset")
    bought = purchases(messages, [category]).select("host", F.col("event_type").alias("_bought"))
    return (enrich(bought, items, F.col("_bought") == F.col(name_key))
            .select("host", *keys, "timestamp"))


def popularity_extreme(messages: DataFrame, catalog_messages: DataFrame, category: str,
                       most: bool) -> DataFrame:
    """The best (or worst) selling item group among purchases, as the reports define it.

    Groups are the catalog attributes; the count is of non-null names, so
    purchases of unknown items form an all-NULL group counting 0.  Ties go to
    the smaller name, NULL last.
    """
    topic = CATEGORY_TOPIC[category]
    name_key = CATALOG_LAYOUT[topic][1].lower()
    keys = [k.lower() for k in CATALOG_LAYOUT[topic][2]]
    counted = (item_details(messages, catalog_messages, category).groupBy(*keys)
               .agg(F.count(name_key).alias("num_of_purchases")))
    return (top_k if most else bottom_k)(counted, "num_of_purchases", 1, [name_key])


def item_popularity(messages: DataFrame, catalog_messages: DataFrame) -> DataFrame:
    """``category, item_name, purchases, rank`` for every catalog item, unsold ones included.

    Purchases are counted per (topic, name) before the join, so the join and
    the per-category rank see one row per item.
    """
    counts = (purchases(messages, PURCHASE_TOPICS, root_hits_on=())
              .groupBy(F.col("topic").alias("_topic"), F.col("event_type").alias("_name"))
              .agg(F.count(F.lit(1)).alias("_n")))
    items = catalog(catalog_messages).select("category", "item_name")
    joined = items.join(counts, (F.col("category") == F.col("_topic"))
                        & (F.col("item_name") == F.col("_name")), "left")
    counted = joined.select("category", "item_name", F.coalesce("_n", F.lit(0)).alias("purchases"))
    return rank_within(counted, ["category"], "purchases")


def active_players_estimate(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``players_estimate``: HyperLogLog++ estimate of distinct buying hosts.

    Repeats do not change a distinct count, so no de-duplication pass is needed.
    """
    hosts = valid_events(messages, PURCHASE_TOPICS).where(is_purchase(PURCHASE_TOPICS)).select("host")
    return approx_distinct_count(hosts, "host", name="players_estimate", rsd=rsd)


# --------------------------------------------------------------------------
# Message hygiene
# --------------------------------------------------------------------------

def distinct_envelopes(messages: DataFrame) -> DataFrame:
    """One row per message: ``topic, partition, offset, timestamp, value``."""
    return messages.select(*MESSAGE_KEY, "timestamp", "value").distinct()


def topic_counts(messages: DataFrame, expected: Sequence[str] = ALL_TOPICS) -> DataFrame:
    """``topic, messages, empty`` for the expected topics plus any other present."""
    spark = messages.sparkSession
    present = messages.select(*MESSAGE_KEY).distinct().groupBy("topic").agg(
        F.count(F.lit(1)).alias("_n"))
    wanted = spark.createDataFrame([(t,) for t in expected], "topic string")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return wanted.join(present, "topic", "full").select("topic", n.alias("messages"),
                                                       (n == 0).alias("empty"))


def bad_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp, reason, raw`` for unparseable messages."""
    raw = F.col("value").cast("string")
    good = F.is_valid_utf8(raw) & payload_map(raw).isNotNull()
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).when(~good, F.lit("malformed"))
    rows = (messages.select(*MESSAGE_KEY, "timestamp", reason.alias("reason"), raw.alias("raw"))
            .where(F.col("reason").isNotNull()))
    return rows.distinct()


def raw_archive(messages: DataFrame, typed: bool = False) -> DataFrame:
    """``topic, partition, offset, raw, timestamp, munged`` for every distinct message.

    ``timestamp`` is UTC text; ``munged`` is the payload re-serialised (NULL
    when it is not JSON).  Malformed payloads are kept.  ``typed`` adds what
    later steps would have to parse again: the time as ``message_time`` and
    the JSON object as a string map, ``payload``.
    """
    extra = [F.col("timestamp").alias("message_time"), payload_map(as_text("value")).alias("payload")] if typed else []
    rows = distinct_envelopes(messages).select(*MESSAGE_KEY, F.col("value").cast("string").alias("raw"),
                                               utc_text("timestamp").alias("timestamp"), *extra)
    return normalize_payload(rows, "raw").select(*MESSAGE_KEY, "raw", "timestamp", "munged",
                                                 *(["message_time", "payload"] if typed else []))


def mask_payloads(messages: DataFrame, values: Mapping[str, str] = DEFAULT_MASK) -> DataFrame:
    """``topic, partition, offset, payload`` with chosen keys set or added."""
    rows = valid_events(messages).select(*MESSAGE_KEY,
                                         override_fields(F.col("raw"), values).alias("payload"))
    return rows.distinct()
