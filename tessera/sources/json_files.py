"""JSON-array files: one record per array element, however large the file.

A file that is one JSON array cannot be parsed from the middle, since a brace
may stand inside a text.  So it is cut at every closing brace, which many tasks
can do at once.  A block of the file is followed twice, as if it began outside
a text and as if inside one, and the blocks before it tell which was right and
how deep it began.  Then it is known which braces end an element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.scans import running_sum


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _deeper(text: Column) -> Column:
    return _count(text, "{[") - _count(text, "}]")


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """The text of each object in the JSON arrays of all files under ``path``, as column ``value``.

    Each file is one array; elements that are not objects are left out.  Files
    are split like any text, so reading scales with their size.
    """
    # A digest tells files apart in far less room than a path, which every piece has to carry.
    pieces = (spark.read.option("lineSep", "}").text(path)
              .select("value", F.md5(F.col("_metadata.file_path").cast("binary")).alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("at"))
              .repartition("file", "block"))
    # Only quotes and brackets are looked at.  An escape never spans two pieces: a brace is not escaped.
    pieces = pieces.withColumn("marks", F.regexp_replace("value", r'(?s)\\.|[^"{}\[\]\\]++', "")).withColumn("quotes", _count(F.col("marks"), '"'))
    so_far = Window.partitionBy("file", "block").orderBy("at")
    pieces = pieces.withColumn("odd", F.sum("quotes").over(so_far) % 2 == 1)
    # A block may begin outside or inside a text, which takes what lies between quotes for the other; so both are followed.
    opened = F.when(F.col("odd") != (F.col("quotes") % 2 == 1), F.lit('"')).otherwise(F.lit(""))
    bare = F.regexp_replace(F.concat(opened, "marks"), '"[^"]*("|$)', "")
    pieces = pieces.select("value", "file", "block", "at", "quotes", "odd", _deeper(bare).alias("bare"), _deeper(F.col("marks")).alias("all"))
    pieces = pieces.withColumns({"outside": F.col("bare") - (~F.col("odd")).cast("int"), "inside": F.col("all") - F.col("bare") - F.col("odd").cast("int")})

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins_inside = F.coalesce(F.sum("quotes").over(earlier) % 2 == 1, F.lit(False))
    blocks = (pieces.groupBy("file", "block").agg(*[F.sum(c).alias(c) for c in ("quotes", "outside", "inside")])
              .withColumn("begins_inside", begins_inside).withColumn("deeper", F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside")))
              .select("file", "block", "begins_inside", F.coalesce(F.sum("deeper").over(earlier), F.lit(0)).alias("begins_at")))

    pieces = pieces.withColumns({c: F.sum(c).over(so_far) for c in ("outside", "inside")}).join(blocks, ["file", "block"])
    depth = F.col("begins_at") + F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside"))
    closes = F.col("odd") == F.col("begins_inside")
    pieces = pieces.select("value", "file", "block", "at", (closes & (depth == 1)).cast("int").alias("ends"))
    pieces = running_sum(pieces, F.col("ends"), "ended", by=["file"], piece="block", order=["at"])
    elements = (pieces.groupBy("file", (F.col("ended") - F.col("ends")).alias("element"))
                .agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("parts"), F.max("ends").alias("whole"))
                .where("whole = 1"))
    text = F.concat(F.array_join("parts.value", "}"), F.lit("}"))
    return elements.select(F.regexp_replace(text, r"^[^{]*", "").alias("value"))
