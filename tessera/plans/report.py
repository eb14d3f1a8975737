"""The whole game report from the published tables, without reading a message again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.metrics import mean_half_up
from tessera.operators.ranking import bottom_k, top_k
from tessera.operators.relations import union_all
from tessera.plans.game import activity_totals, billed_spend, guild_totals, with_totals
from tessera.session import ensure_checkpoint_dir

# Topic -> published event table, published catalog table, name column of the catalog.
PURCHASE_TABLES = {"swords": ("swords_events", "swords_md", "sword_name"), "shields": ("shield_events", "shields_md", "shield_name"),
                   "potions": ("potion_events", "potions_md", "potion_name")}


def analytics_report(spark: SparkSession, database: str) -> DataFrame:
    """``report, subject, value``: each line of every game report.

    Reports: ``event_count``; ``bill_by_player``, ``avg_purchase_by_player``
    and ``bill_by_guild`` with a line each; the most and least popular sword
    and shield with their purchases.  Totals per player are computed once, and
    all bills come from them.
    """
    ensure_checkpoint_dir(spark)
    table = lambda name: spark.table(f"{database}.{name}")
    events = union_all(*[table(source).select(F.lit(topic).alias("topic"), "event_type", "host") for topic, source in
                         [*((t, names[0]) for t, names in PURCHASE_TABLES.items()), ("guilds", "guild_join_events")]])
    items = union_all(*[table(source).select(F.lit(topic).alias("category"), F.col(name).alias("item_name"), F.col("price").try_cast("int").alias("price"))
                        for topic, (_, source, name) in PURCHASE_TABLES.items()])
    totals = with_totals(table("players_events"), activity_totals(events, items)).checkpoint()
    joins = table("guild_join_events").select(F.col("host").alias("_guild_member"), F.col("event_type").alias("guild_name"))

    def lines(report: str, rows: DataFrame, subject: str | None, value) -> DataFrame:
        name = F.col(subject) if subject else F.lit(None).cast("string")
        return rows.select(F.lit(report).alias("report"), name.alias("subject"), value.cast("double").alias("value"))

    billing_rows = F.greatest("joins", F.lit(1)) * F.greatest("bought", F.lit(1))
    reports = [lines("event_count", totals.agg(F.coalesce(F.sum(billing_rows), F.lit(0)).alias("n")), None, F.col("n")),
               lines("bill_by_player", totals, "player_id", billed_spend()),
               lines("avg_purchase_by_player", totals, "player_id", mean_half_up(F.col("spend"), F.col("priced"))),
               lines("bill_by_guild", guild_totals(totals, joins), "guild_name", F.col("total_bill"))]
    for topic, kind in (("swords", "sword"), ("shields", "shield")):
        # Purchases of unknown items form a group without a name, which counts no item.
        names = items.where(F.col("category") == topic).select("item_name")
        sold = events.where((F.col("topic") == topic) & F.col("event_type").isNotNull()).groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
        counts = (sold.join(names, F.col("event_type") == F.col("item_name"), "left").groupBy("item_name")
                  .agg(F.sum(F.when(F.col("item_name").isNotNull(), F.col("n")).otherwise(0)).alias("purchases")))
        for which, pick in (("most", top_k), ("least", bottom_k)):
            reports.append(lines(f"{which}_popular_{kind}", pick(counts, "purchases", 1, ["item_name"]), "item_name", F.col("purchases")))
    return union_all(*reports)
