"""Mix sources to target weights by repeating documents a Poisson number of times.

A source that should make up more of the mixture than it does now has a mean
repetition rate above 1, one that should shrink a rate below 1.  Each document
draws its own count from a hash of itself, so the draw needs no coordination
and a rerun gives the same mixture.

A tiny source in a large corpus can have a rate of millions.  A Poisson number
is the sum of Poisson numbers whose rates add up to its own, so such a rate is
drawn in parts, and the copies of one document are made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import materialise
from tessera.sources.tables import read_table


#: The largest rate that is drawn in one part.
PART = 100
#: A task makes so many copies of a document at a time.
BLOCK = 10_000


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... up to where it is 1 for all that doubles can tell."""
    most = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    # Logarithms keep the terms of large rates from vanishing.
    term = lambda k: F.exp(k * F.log(rate) - rate - F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0),
                                                               lambda sum_, i: sum_ + F.log(i.cast("double"))))
    return F.aggregate(F.sequence(F.lit(0), most), F.array().cast("array<double>"),
                       lambda done, k: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0.0)) + term(k))))


def repetitions(number: Column, parts: Column, steps: Column) -> Column:
    """How often a document with this hash is repeated: one look into the distribution for each part of the rate."""
    def draw(part: Column) -> Column:
        own = F.when(part == 1, number).otherwise(F.xxhash64(number, part))
        return F.size(F.filter(steps, lambda step: step <= F.shiftrightunsigned(own, 11) / float(1 << 53)))
    return F.aggregate(F.sequence(F.lit(1).cast("long"), parts), F.lit(0).cast("long"), lambda sum_, part: sum_ + draw(part))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, *, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", copy_col: str = "copy", temperature: float = 2.0,
                size: float = 1.0, seed: int = 0) -> DataFrame:
    """The mixture in random order: every input column, and the number of the copy from 1.

    A source's share is measured in characters of text.  `weights` gives the
    target share of each source, in any unit; sources without one are left out,
    as are those with weight 0.  By default the shares are the present ones to
    the power 1/temperature, which raises small sources.  The mixture has about
    `size` times the text of the input.

    A null source is a source like any other.  Null and empty texts are
    repeated at their source's rate.  Equal rows get equal counts.
    """
    spark = docs.sparkSession
    length = F.coalesce(F.length(F.col(text_col).cast("string")), F.lit(0))
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("from")).agg((F.sum(length) + 1).cast("double").alias("held"))
    held = sizes.agg(F.sum("held")).first()[0]
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("held", 1 / temperature))
    else:
        table = spark.createDataFrame(list(weights.items()), "source string, weight double")
        sizes = sizes.join(table, sizes["from"].eqNullSafe(table["source"])).drop("source").where("weight > 0")
    sizes = materialise(sizes, "source-sizes")
    weight = sizes.agg(F.sum("weight")).first()[0]
    if weight is None:
        return docs.where(F.lit(False)).withColumn(copy_col, F.lit(1))
    rate = F.col("weight") / weight * held * size / F.col("held")
    # Written out, the table's size is known, and Spark broadcasts it only if it is small.
    parts = F.greatest(F.ceil(rate / PART), F.lit(1))
    steps = materialise(sizes.select("from", parts.alias("parts"), poisson_steps(rate / parts).alias("steps")), "source-rates")

    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).cast("string").alias("of"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("hash"))
    drawn = (rows.join(steps, rows["of"].eqNullSafe(steps["from"])).withColumn("times", repetitions(F.col("hash"), F.col("parts"), F.col("steps")))
             .where("times > 0").select("row", "hash", "parts", "times", F.explode(F.expr(f"sequence(0, (times - 1) div {BLOCK})")).alias("block")))
    spread = drawn.where("parts = 1")
    if not steps.where("parts > 1").isEmpty():
        spread = spread.union(drawn.where("parts > 1").repartition("hash", "block"))
    number = F.explode(F.sequence((F.col("block") * BLOCK + 1).cast("int"), F.least("times", (F.col("block") + 1) * BLOCK).cast("int")))
    spread = spread.select("row", "hash", number.alias("number")).withColumn("order", F.xxhash64("hash", "number"))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != copy_col]
    return spread.repartition("order").sortWithinPartitions("order").select(*columns, F.col("number").alias(copy_col))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents mixed with small sources raised, in random order."""
    return mix_sources(read_table(spark, source_dir, "documents"))
