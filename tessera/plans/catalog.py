"""Current-state tables merged from republished records, and the published views.

Item and player records are republished whenever they change.  A merge keeps,
per key, the record with the greatest message timestamp and then offset, from
the union of what the table already holds and what the topic now carries.
Replaying messages or rerunning the merge therefore changes nothing.

The merged result is checkpointed (written under the session's checkpoint
folder) before it replaces the table, so the table is never read and
overwritten by the same job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tessera.operators.relations import latest_by_key
from tessera.plans import game
from tessera.plans.ingest import row_counts
from tessera.session import ensure_checkpoint_dir

CATALOG_COLUMNS = ["category", "item_name", "inventory_id", "item_kind", "item_length",
                   "item_weight", "price", "updated_at"]
PLAYER_COLUMNS = ["player_id", "player_name", "player_location", "updated_at"]


def _existing(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_latest(spark: SparkSession, incoming: DataFrame, path: str, keys: list[str],
                 order: tuple[str, ...]) -> DataFrame:
    """Merge ``incoming`` into the Parquet table at ``path``; newest row per key wins."""
    ensure_checkpoint_dir(spark)
    current = _existing(spark, path, incoming)
    candidates = incoming if current is None else current.unionByName(incoming)
    merged = latest_by_key(candidates, keys, order).select(*incoming.columns).checkpoint()
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(incoming.schema).parquet(path)


def merge_catalog(spark: SparkSession, catalog_messages: DataFrame, path: str) -> DataFrame:
    """Upsert the item catalog; returns the current rows (one per category and name)."""
    incoming = game.catalog(catalog_messages)
    merged = merge_latest(spark, incoming, path, ["category", "item_name"],
                          ("updated_at", "source_offset"))
    return merged.select(*CATALOG_COLUMNS)


def merge_players(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Upsert the players table; returns the current rows (one per player)."""
    incoming = game.players(messages)
    merged = merge_latest(spark, incoming, path, ["player_id"], ("updated_at", "source_offset"))
    return merged.select(*PLAYER_COLUMNS)


#: Category, event table and catalog table of each purchase topic; the catalog names items in "<category>_name".
PURCHASE_TABLES = [("sword", "swords_events", "swords_md"), ("shield", "shield_events", "shields_md"),
                   ("potion", "potion_events", "potions_md")]


def _with_lonely(left: str, kept: list[str], right: str, columns: str, missing: str) -> str:
    """Every player with each matching row, and players without any once.

    One player can have a large part of all rows.  An inner join lets adaptive
    execution split that player's rows; an outer join on this side would not.
    """
    player = ", ".join(f"player.{c}" for c in kept)
    return (f"SELECT {player}, {columns} FROM {right} AS event JOIN {left} AS player ON player.player_id = event.host "
            f"UNION ALL SELECT {player}, {missing} FROM {left} AS player LEFT ANTI JOIN {right} AS event "
            "ON player.player_id = event.host")


def view_queries(database: str) -> dict[str, str]:
    """The query behind each published view, in the order in which they build on each other.

    Prices are published as text and cast where they are summed.
    """
    at = lambda name: f"{database}.{name}"
    player = ["player_id", "player_name", "player_location"]
    views = {"players_full": _with_lonely(at("players_events"), player, at("guild_join_events"),
                                          "event.event_type AS guild_name", "NULL AS guild_name")}
    for item, events, catalog in PURCHASE_TABLES:
        bought = (f"FROM {at(events)} AS event LEFT JOIN {at(catalog)} AS item ON item.{item}_name = event.event_type "
                  "WHERE event.event_type IS NOT NULL")
        views[f"{item}s_price"] = f"SELECT event.host, item.{item}_name AS item_name, item.price {bought}"
        if item != "potion":
            views[f"{item}s_details"] = f"SELECT event.host, item.* {bought}"
    views["all_prices"] = " UNION ALL ".join(f"TABLE {at(f'{item}s_price')}" for item, _, _ in PURCHASE_TABLES)
    # Ledgers keep root-page hits on shields and potions; nobody is billed for them.
    billed = " UNION ALL ".join(
        f"SELECT event.host, item.{item}_name AS item_name, item.price FROM {at(events)} AS event LEFT JOIN {at(catalog)} AS item "
        f"ON item.{item}_name = event.event_type WHERE event.event_type <> '{game.ROOT_EVENT}'" for item, events, catalog in PURCHASE_TABLES)
    views["billings"] = _with_lonely(at("players_full"), [*player, "guild_name"], f"({billed})",
                                     "event.item_name, event.price", "NULL AS item_name, NULL AS price")
    return views


def publish_views(spark: SparkSession, database: str = "default") -> DataFrame:
    """Create or replace the billing and popularity views of a database; returns their row counts.

    The tables of a game ingest must exist in it.  The session's current
    database stays as it is.
    """
    views = view_queries(database)
    for name, body in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {body}")
    return row_counts(spark, list(views), "view_name", database)
