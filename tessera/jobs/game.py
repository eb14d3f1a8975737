"""Game jobs over ``game_messages`` and ``catalog_messages`` and their reference SQL.

The reference SQL decodes each payload with the SQL engine's JSON functions:
only values that are JSON objects count, replayed messages (same topic,
partition and offset) count once, ``Host`` is matched in any letter case, and
catalogs and players keep their latest record (timestamp, then offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import activity
from tessera.plans import game as plan
from tessera.plans.catalog import merge_catalog, merge_players
from tessera.session import output_path, source_key
from tessera.sources.messages import read_topic
from tessera.sources.tables import table_path


def load_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_topic(spark, table_path(source_dir, "game_messages"))


def load_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_topic(spark, table_path(source_dir, "catalog_messages"))


def _host(raw: str = "raw") -> str:
    """First non-null value under a key spelled 'host' in any case."""
    return (f"list_filter(list_transform(list_filter(json_keys({raw}), lambda k: lower(k) = 'host'), "
            f"lambda k: json_extract_string({raw}, '$.\"' || k || '\"')), lambda v: v IS NOT NULL)[1]")


def _is_object(raw: str = "raw") -> str:
    return f"(CASE WHEN json_valid({raw}) THEN json_type({raw}) END) = 'OBJECT'"


def _latest(source: str, key: str, cols: str, where: str) -> str:
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY \"timestamp\" DESC, \"offset\" DESC) AS rn FROM {source} WHERE {where}) x "
            "WHERE rn = 1")


def _j(path: str) -> str:
    return f"json_extract_string(raw, '$.\"{path}\"')"


# Decoded distinct messages, valid events, dimensions, ledgers and billing rows.
# Message times are given as UTC wall-clock values without a zone.
GAME_CTE = f"""WITH gm AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
              value FROM game_messages),
g AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS raw FROM gm WHERE value IS NOT NULL),
ge AS (SELECT *, json_extract_string(raw, '$.event_type') AS event_type, {_host()} AS host
       FROM (SELECT * FROM g WHERE {_is_object()}) o),
cmsg AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
                value FROM catalog_messages),
c AS (SELECT * FROM (SELECT topic, "offset", "timestamp", decode(value) AS raw FROM cmsg
      WHERE value IS NOT NULL) d WHERE {_is_object()}),
sw AS ({_latest("c", _j("Sword_Name"),
                f"{_j('Inventory_ID')} AS inventory_id, {_j('Price')} AS price, "
                f"{_j('Sword_Length')} AS sword_length, {_j('Sword_Name')} AS sword_name, "
                f"{_j('Sword_Type')} AS sword_type, {_j('Sword_Weight')} AS sword_weight, \"timestamp\"",
                f"topic = 'swords_md' AND {_j('Sword_Name')} IS NOT NULL")}),
sh AS ({_latest("c", _j("Shield_Name"),
                f"{_j('Inventory_ID')} AS inventory_id, {_j('Price')} AS price, "
                f"{_j('Shield_Category')} AS shield_category, {_j('Shield_Name')} AS shield_name, "
                f"{_j('Shield_Weight')} AS shield_weight, \"timestamp\"",
                f"topic = 'shields_md' AND {_j('Shield_Name')} IS NOT NULL")}),
po AS ({_latest("c", _j("Potion_Name"),
                f"{_j('Inventory_ID')} AS inventory_id, {_j('Potion_Name')} AS potion_name, "
                f"{_j('Price')} AS price, \"timestamp\"",
                f"topic = 'potions_md' AND {_j('Potion_Name')} IS NOT NULL")}),
pl AS ({_latest("ge", _j("Player_ID"),
                f"{_j('Player_ID')} AS player_id, {_j('Player_Name')} AS player_name, "
                f"{_j('Player_location')} AS player_location, \"timestamp\" AS updated_at",
                f"topic = 'players' AND {_j('Player_ID')} IS NOT NULL")}),
jn AS (SELECT "partition", "offset", "timestamp", event_type AS guild_name, host FROM ge
       WHERE topic = 'guilds' AND event_type IS NOT NULL AND event_type <> 'leave_guild'),
pf AS (SELECT pl.player_id, pl.player_name, pl.player_location, jn.guild_name
       FROM pl LEFT JOIN jn ON pl.player_id = jn.host),
swp AS (SELECT e.host, s.sword_name AS item_name, TRY_CAST(s.price AS INTEGER) AS price FROM ge e
        LEFT JOIN sw s ON e.event_type = s.sword_name
        WHERE e.topic = 'swords' AND e.event_type IS NOT NULL AND e.event_type <> 'default'),
shp AS (SELECT e.host, s.shield_name AS item_name, TRY_CAST(s.price AS INTEGER) AS price FROM ge e
        LEFT JOIN sh s ON e.event_type = s.shield_name
        WHERE e.topic = 'shields' AND e.event_type IS NOT NULL),
pop AS (SELECT e.host, s.potion_name AS item_name, TRY_CAST(s.price AS INTEGER) AS price FROM ge e
        LEFT JOIN po s ON e.event_type = s.potion_name
        WHERE e.topic = 'potions' AND e.event_type IS NOT NULL),
ap AS (SELECT * FROM swp UNION ALL SELECT * FROM shp UNION ALL SELECT * FROM pop),
bl AS (SELECT pf.*, ap.item_name, ap.price FROM pf LEFT JOIN ap ON pf.player_id = ap.host),
bp AS (SELECT player_id, player_name, player_location, CAST(sum(price) AS BIGINT) AS total_bill
       FROM bl GROUP BY 1, 2, 3),
bg AS (SELECT guild_name, CAST(sum(price) AS BIGINT) AS total_bill FROM bl GROUP BY 1)
"""


def game_sword_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sword-topic purchases, root-page hits excluded."""
    return plan.sword_purchases(load_game(spark, source_dir))


GAME_SWORD_PURCHASES_SQL = GAME_CTE + (
    "SELECT \"partition\", \"offset\", \"timestamp\", event_type, host FROM ge "
    "WHERE topic = 'swords' AND event_type IS NOT NULL AND event_type <> 'default'")


def game_default_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root-page hits, landed as their own Parquet dataset and read back."""
    hits = plan.default_hits(load_game(spark, source_dir))
    path = output_path(spark, "default_hits", source_key(source_dir))
    hits.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


GAME_DEFAULT_HITS_SQL = GAME_CTE + (
    f"SELECT \"partition\", \"offset\", \"timestamp\", host, {_j('User-Agent')} AS user_agent "
    "FROM ge WHERE topic = 'swords' AND event_type = 'default'")


def game_guild_joins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guild joins (leaves excluded)."""
    return plan.guild_joins(load_game(spark, source_dir))


GAME_GUILD_JOINS_SQL = GAME_CTE + "SELECT * FROM jn"


def game_players_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every player with each guild joined."""
    return plan.players_full(load_game(spark, source_dir))


GAME_PLAYERS_FULL_SQL = GAME_CTE + "SELECT * FROM pf"


def game_swords_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sword purchases priced from the current catalog."""
    return plan.priced(load_game(spark, source_dir), load_catalog(spark, source_dir), "swords")


GAME_SWORDS_PRICE_SQL = GAME_CTE + "SELECT * FROM swp"


def game_shields_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shield purchases priced from the current catalog."""
    return plan.priced(load_game(spark, source_dir), load_catalog(spark, source_dir), "shields")


GAME_SHIELDS_PRICE_SQL = GAME_CTE + "SELECT * FROM shp"


def game_potions_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Potion purchases priced from the current catalog."""
    return plan.priced(load_game(spark, source_dir), load_catalog(spark, source_dir), "potions")


GAME_POTIONS_PRICE_SQL = GAME_CTE + "SELECT * FROM pop"


def game_all_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ledger of every priced purchase."""
    return plan.all_prices(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_ALL_PRICES_SQL = GAME_CTE + "SELECT * FROM ap"


def game_billings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per player, guild join and purchase."""
    return plan.billings(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_BILLINGS_SQL = GAME_CTE + "SELECT * FROM bl"


def game_event_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of billing rows."""
    return plan.billing_row_count(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_EVENT_COUNT_SQL = GAME_CTE + "SELECT CAST(count(*) AS BIGINT) AS all_events FROM bl"


def game_bill_by_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spend per player."""
    return plan.bill_by_player(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_BILL_BY_PLAYER_SQL = GAME_CTE + "SELECT * FROM bp"


def game_avg_purchase_by_player(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean purchase price per player, two decimals, halves away from zero."""
    return plan.avg_purchase_by_player(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_AVG_PURCHASE_BY_PLAYER_SQL = GAME_CTE + (
    "SELECT player_id, player_name, player_location, "
    "CASE WHEN count(price) = 0 THEN NULL ELSE "
    "floor((200 * sum(price) + count(price)) / (2 * count(price))) / 100.0 END AS average_purchase_cost "
    "FROM bl GROUP BY 1, 2, 3")


def game_bill_by_guild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total spend per guild."""
    return plan.bill_by_guild(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_BILL_BY_GUILD_SQL = GAME_CTE + "SELECT * FROM bg"


def game_spend_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top and bottom spenders, ties included."""
    return plan.spend_extremes(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_SPEND_EXTREMES_SQL = GAME_CTE + (
    ", nb AS (SELECT * FROM bp WHERE total_bill IS NOT NULL) "
    "SELECT 'highest' AS extreme, * FROM nb WHERE total_bill = (SELECT max(total_bill) FROM nb) "
    "UNION ALL SELECT 'lowest' AS extreme, * FROM nb WHERE total_bill = (SELECT min(total_bill) FROM nb)")


def game_guild_spend_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each guild outspends the lowest-spending guild, in percent."""
    return plan.guild_spend_gap(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_GUILD_SPEND_GAP_SQL = GAME_CTE + (
    ", ng AS (SELECT * FROM bg WHERE guild_name IS NOT NULL AND total_bill IS NOT NULL), "
    "lo AS (SELECT min(total_bill) AS lowest FROM ng) "
    "SELECT guild_name, total_bill, CASE WHEN lowest = 0 THEN NULL "
    "ELSE 100.0 * (total_bill - lowest) / lowest END AS pct_over_lowest FROM ng, lo")


def game_bill_by_player_latest_guild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per player, each purchase once, with the player's latest guild."""
    return plan.bill_by_player_latest_guild(load_game(spark, source_dir),
                                            load_catalog(spark, source_dir))


GAME_BILL_BY_PLAYER_LATEST_GUILD_SQL = GAME_CTE + (
    ", lg AS (SELECT host, guild_name FROM (SELECT host, guild_name, row_number() OVER ("
    "PARTITION BY host ORDER BY \"timestamp\" DESC, guild_name DESC) AS rn FROM jn) x WHERE rn = 1), "
    "sp AS (SELECT host, CAST(sum(price) AS BIGINT) AS total_bill FROM ap GROUP BY 1) "
    "SELECT pl.player_id, lg.guild_name, sp.total_bill FROM pl "
    "LEFT JOIN lg ON pl.player_id = lg.host LEFT JOIN sp ON pl.player_id = sp.host")


def game_swords_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sword purchases with every catalog attribute."""
    return plan.item_details(load_game(spark, source_dir), load_catalog(spark, source_dir), "swords")


GAME_SWORDS_DETAILS_SQL = GAME_CTE + (
    "SELECT e.host, s.* FROM ge e LEFT JOIN sw s ON e.event_type = s.sword_name "
    "WHERE e.topic = 'swords' AND e.event_type IS NOT NULL AND e.event_type <> 'default'")


def game_shields_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shield purchases with every catalog attribute."""
    return plan.item_details(load_game(spark, source_dir), load_catalog(spark, source_dir), "shields")


GAME_SHIELDS_DETAILS_SQL = GAME_CTE + (
    "SELECT e.host, s.* FROM ge e LEFT JOIN sh s ON e.event_type = s.shield_name "
    "WHERE e.topic = 'shields' AND e.event_type IS NOT NULL")

_SWORD_GROUP = "inventory_id, price, sword_length, sword_name, sword_type, sword_weight"
_SHIELD_GROUP = "inventory_id, price, shield_category, shield_name, shield_weight"


def game_most_popular_sword(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-selling sword."""
    return plan.popularity_extreme(load_game(spark, source_dir), load_catalog(spark, source_dir),
                                   "swords", most=True)



def game_least_popular_sword(spark: SparkSession, source_dir: str) -> DataFrame:
    """The worst-selling sword among those sold."""
    return plan.popularity_extreme(load_game(spark, source_dir), load_catalog(spark, source_dir),
                                   "swords", most=False)


def game_most_popular_shield(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-selling shield."""
    return plan.popularity_extreme(load_game(spark, source_dir), load_catalog(spark, source_dir),
                                   "shields", most=True)


def game_least_popular_shield(spark: SparkSession, source_dir: str) -> DataFrame:
    """The worst-selling shield among those sold."""
    return plan.popularity_extreme(load_game(spark, source_dir), load_catalog(spark, source_dir),
                                   "shields", most=False)


def _popularity_sql(details_sql: str, group: str, name: str, direction: str) -> str:
    body = details_sql[len(GAME_CTE):]
    return (GAME_CTE + f", d AS ({body}) SELECT {group}, CAST(count({name}) AS BIGINT) AS num_of_purchases "
            f"FROM d GROUP BY {group} ORDER BY num_of_purchases {direction}, {name} NULLS LAST LIMIT 1")


GAME_MOST_POPULAR_SWORD_SQL = _popularity_sql(GAME_SWORDS_DETAILS_SQL, _SWORD_GROUP, "sword_name", "DESC")
GAME_LEAST_POPULAR_SWORD_SQL = _popularity_sql(GAME_SWORDS_DETAILS_SQL, _SWORD_GROUP, "sword_name", "ASC")
GAME_MOST_POPULAR_SHIELD_SQL = _popularity_sql(GAME_SHIELDS_DETAILS_SQL, _SHIELD_GROUP, "shield_name", "DESC")
GAME_LEAST_POPULAR_SHIELD_SQL = _popularity_sql(GAME_SHIELDS_DETAILS_SQL, _SHIELD_GROUP, "shield_name", "ASC")


def game_item_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and in-category rank of every catalog item."""
    return plan.item_popularity(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_ITEM_POPULARITY_SQL = GAME_CTE + (
    ", items AS (SELECT 'swords' AS category, sword_name AS item_name FROM sw "
    "UNION ALL SELECT 'shields', shield_name FROM sh UNION ALL SELECT 'potions', potion_name FROM po), "
    "cnt AS (SELECT topic, event_type, count(*) AS n FROM ge "
    "WHERE topic IN ('swords', 'shields', 'potions') AND event_type IS NOT NULL GROUP BY 1, 2) "
    "SELECT category, item_name, CAST(coalesce(n, 0) AS BIGINT) AS purchases, "
    "CAST(rank() OVER (PARTITION BY category ORDER BY coalesce(n, 0) DESC) AS INTEGER) AS rank "
    "FROM items LEFT JOIN cnt ON items.category = cnt.topic AND items.item_name = cnt.event_type")


def game_active_players_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct buying players."""
    return plan.active_players_estimate(load_game(spark, source_dir))


def game_topic_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per game and catalog topic; an expected topic with none is empty."""
    both = load_game(spark, source_dir).unionByName(load_catalog(spark, source_dir))
    return plan.topic_counts(both)


GAME_TOPIC_COUNTS_SQL = (
    "WITH m AS (SELECT DISTINCT topic, \"partition\", \"offset\" FROM (SELECT topic, \"partition\", \"offset\" "
    "FROM game_messages UNION ALL SELECT topic, \"partition\", \"offset\" FROM catalog_messages) u), "
    "cnt AS (SELECT topic, count(*) AS n FROM m GROUP BY 1), "
    "expected AS (SELECT unnest(['swords', 'shields', 'potions', 'guilds', 'players', "
    "'swords_md', 'shields_md', 'potions_md']) AS topic) "
    "SELECT coalesce(expected.topic, cnt.topic) AS topic, CAST(coalesce(n, 0) AS BIGINT) AS messages, "
    "coalesce(n, 0) = 0 AS empty FROM expected FULL JOIN cnt ON expected.topic = cnt.topic")


def game_bad_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Game and catalog messages that cannot be parsed, with the reason."""
    both = load_game(spark, source_dir).unionByName(load_catalog(spark, source_dir))
    return plan.bad_messages(both)


GAME_BAD_MESSAGES_SQL = (
    "WITH m AS (SELECT DISTINCT topic, \"partition\", \"offset\", timezone('UTC', \"timestamp\") AS \"timestamp\", "
    "value FROM ("
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", value FROM game_messages UNION ALL "
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", value FROM catalog_messages) u), "
    "d AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    "CASE WHEN value IS NOT NULL THEN decode(value) END AS raw FROM m) "
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    f"CASE WHEN raw IS NULL THEN 'null_value' ELSE 'malformed' END AS reason, raw FROM d "
    f"WHERE raw IS NULL OR NOT coalesce({_is_object()}, FALSE)")


def game_raw_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every game and catalog message, partitioned by topic, and read it back."""
    both = load_game(spark, source_dir).unionByName(load_catalog(spark, source_dir))
    path = output_path(spark, "raw_archive", source_key(source_dir))
    archive = plan.raw_archive(both, typed=True).hint("rebalance", "topic")
    archive.write.mode("overwrite").partitionBy("topic").parquet(path)
    return spark.read.parquet(path).select("topic", "partition", "offset", "raw", "timestamp", "munged")


def game_payload_mask(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every game event with ``User-Agent`` masked and a ``source`` key added."""
    return plan.mask_payloads(load_game(spark, source_dir))


def catalog_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge republished items into the current catalog table and return it."""
    return merge_catalog(spark, load_catalog(spark, source_dir), output_path(spark, "catalog", source_key(source_dir)))


CATALOG_UPSERT_SQL = GAME_CTE + (
    "SELECT 'swords' AS category, sword_name AS item_name, inventory_id, sword_type AS item_kind, "
    "sword_length AS item_length, sword_weight AS item_weight, TRY_CAST(price AS INTEGER) AS price, "
    "\"timestamp\" AS updated_at FROM sw UNION ALL "
    "SELECT 'shields', shield_name, inventory_id, shield_category, NULL, shield_weight, "
    "TRY_CAST(price AS INTEGER), \"timestamp\" FROM sh UNION ALL "
    "SELECT 'potions', potion_name, inventory_id, NULL, NULL, NULL, TRY_CAST(price AS INTEGER), "
    "\"timestamp\" FROM po")


def players_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge republished player records into the current players table and return it."""
    return merge_players(spark, load_game(spark, source_dir), output_path(spark, "players", source_key(source_dir)))


PLAYERS_UPSERT_SQL = GAME_CTE + "SELECT * FROM pl"


def game_player_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each player: when they played, how much and whether they bought."""
    return activity.player_sessions(load_game(spark, source_dir))


_BOUGHT = "topic <> 'guilds' AND event_type IS NOT NULL AND NOT (topic = 'swords' AND event_type = 'default')"
GAME_PLAYER_SESSIONS_SQL = GAME_CTE + f""", ev AS (
  SELECT host, "timestamp" AS ts, CASE WHEN {_BOUGHT} THEN 1 ELSE 0 END AS bought
  FROM ge WHERE topic IN ('swords', 'shields', 'potions', 'guilds') AND host IS NOT NULL),
fresh AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts FROM ev),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY host ORDER BY ts) AS no FROM fresh)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, CAST(sum(bought) AS BIGINT) AS purchases
FROM numbered GROUP BY host, no"""


def game_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per day and item, at the price in force when each purchase was made."""
    return activity.daily_sales(load_game(spark, source_dir), load_catalog(spark, source_dir))


_HISTORY = f"""history AS (
  SELECT left(topic, length(topic) - 3) AS category, "timestamp" AS ts, "offset", TRY_CAST({_j('Price')} AS INTEGER) AS price,
         CASE topic WHEN 'swords_md' THEN {_j('Sword_Name')} WHEN 'shields_md' THEN {_j('Shield_Name')} ELSE {_j('Potion_Name')} END AS item_name
  FROM c WHERE topic IN ('swords_md', 'shields_md', 'potions_md'))"""
GAME_DAILY_SALES_SQL = GAME_CTE + f""", {_HISTORY},
record AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY category, item_name, ts ORDER BY "offset" DESC) = 1),
sold AS (SELECT topic AS category, event_type AS item_name, "timestamp" AS ts FROM ge
         WHERE topic IN ('swords', 'shields', 'potions') AND {_BOUGHT})
SELECT CAST(sold.ts AS DATE) AS sale_date, sold.category, sold.item_name, count(*) AS purchases, CAST(sum(record.price) AS BIGINT) AS revenue
FROM sold ASOF LEFT JOIN record ON sold.category = record.category AND sold.item_name = record.item_name AND sold.ts >= record.ts
GROUP BY ALL"""


def game_guild_membership_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guild joins and leaves of each player in order, and how long each membership lasts."""
    return activity.guild_history(load_game(spark, source_dir))


GAME_GUILD_MEMBERSHIP_HISTORY_SQL = GAME_CTE + """, steps AS (
  SELECT *, event_type = 'leave_guild' AS leaves FROM ge WHERE topic = 'guilds' AND event_type IS NOT NULL AND host IS NOT NULL)
SELECT host, CAST(row_number() OVER w AS INTEGER) AS event_no, CASE WHEN leaves THEN 'leave' ELSE 'join' END AS event,
       CASE WHEN NOT leaves THEN event_type END AS guild_name, "timestamp" AS event_at,
       CASE WHEN NOT leaves THEN min(CASE WHEN leaves THEN "timestamp" END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END AS member_until
FROM steps WINDOW w AS (PARTITION BY host ORDER BY "timestamp", "offset", "partition")"""


def game_purchase_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every message on the purchase topics: billed, or why not."""
    return activity.purchase_fates(load_game(spark, source_dir), load_catalog(spark, source_dir))


GAME_PURCHASE_RECONCILIATION_SQL = GAME_CTE + f""", {_HISTORY},
fates AS (
  SELECT m.topic, CASE
    WHEN m.value IS NULL THEN 'null_value' WHEN e.topic IS NULL THEN 'malformed' WHEN e.event_type IS NULL THEN 'no_event_type'
    WHEN e.event_type = 'default' THEN 'root_hit'
    WHEN e.host IS NULL OR e.host NOT IN (SELECT player_id FROM pl) THEN 'unknown_player'
    WHEN (m.topic, e.event_type) NOT IN (SELECT (category, item_name) FROM history WHERE item_name IS NOT NULL) THEN 'unknown_item'
    ELSE 'billed' END AS fate
  FROM gm m LEFT JOIN ge e ON m.topic = e.topic AND m."partition" = e."partition" AND m."offset" = e."offset"
  WHERE m.topic IN ('swords', 'shields', 'potions'))
SELECT topic, fate, count(*) AS messages FROM fates GROUP BY ALL"""
