"""Find benchmark items inside documents, so that they can be kept out of training data.

Built from Spark's own functions alone.  Where a document shares a shingle
with an item, a window of the item's size is laid over the document so that
the shared shingles coincide; without any such shingle no window could pass
the final test.  Each window gets a SimHash of its words, 126 bits long.  Cut
into one block more than the search radius, two fingerprints within the radius
agree in at least one block, so looking up the blocks finds every item in reach
among those that gave the window its place.  The items found are then compared
exactly, by their weighted shingles.  An item of which four fifths of the
shingles are left differs in some 25 bits and hardly ever in more than the
radius of 41; an unrelated one differs in about 63.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fingerprints import once
from tessera.llm.storage import materialise
from tessera.sources.tables import read_table

SHINGLE = 5
#: Each of the two numbers of a fingerprint has so many blocks of 3 bits.
BLOCKS = 21
RADIUS = 2 * BLOCKS - 1
#: Shingles of items that are broadcast at a time; longer benchmarks are searched in several passes.
AT_ONCE = 500_000


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and layout do not count."""
    plain = F.btrim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.split(plain, " ")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words, or of the whole text if it is shorter."""
    return once(words, lambda all_: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_) - SHINGLE + 1, F.lit(1))),
                                                lambda i: F.xxhash64(F.slice(all_, i, SHINGLE))))


def simhash(words: Column) -> Column:
    """Two numbers of 63 bits, each bit the majority among the words' hashes."""
    def of(hashes: Column) -> Column:
        def bit(b: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, b).cast("int"))
            return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(3 * BLOCKS - 1)), F.lit(0).cast("long"), lambda all_, b: all_.bitwiseOR(bit(b)))
    return F.array(*[once(F.transform(words, lambda w: F.xxhash64(w, F.lit(half))), of) for half in range(2)])


def distance(one: Column, two: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(one[0].bitwiseXOR(two[0])) + F.bit_count(one[1].bitwiseXOR(two[1]))


def _blocks(print_: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(RADIUS)), lambda b: b * 8 + F.call_function(
        "shiftrightunsigned", F.get(print_, (b / BLOCKS).cast("int")), b % BLOCKS * 3).bitwiseAND(7).cast("int"))


def _row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    return F.xxhash64(docs[id_col], docs[text_col], F.length(docs[text_col].cast("string")))


def _matches(docs: DataFrame, items: DataFrame, item_col: str, least: float) -> DataFrame:
    """Pairs of documents (columns id and key) and items that they contain."""
    items = items.select(F.col(item_col).alias("item"), words_of(F.col("text")).alias("words")).where("words[0] != ''").distinct()
    items = items.withColumn("shingles", shingles_of(F.col("words"))).withColumn("n", F.size("words"))
    places = items.select("item", "n", F.posexplode("shingles").alias("offset", "shingle"))
    # A shingle that many items share says less about each of them.
    weights = places.groupBy("shingle").agg((1 / F.countDistinct("item")).alias("weight"))
    weighted = places.join(weights, "shingle").groupBy("item").agg(
        F.collect_set(F.struct("shingle", "weight")).alias("weighted"))
    index = materialise(items.join(weighted, "item").select("item", "weighted", simhash(F.col("words")).alias("print")), "items")
    places = materialise(places, "item-shingles")
    passes = places.count() // AT_ONCE + 1

    found = None
    for i in range(passes):
        part = places.where(F.pmod(F.xxhash64("shingle"), F.lit(passes)) == i)
        shared = (docs.select("id", "key", "words", F.posexplode(shingles_of(F.col("words"))).alias("at", "shingle"))
                  .join(F.broadcast(part), "shingle"))
        start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
        laid = shared.select("id", "key", start.alias("start"), "item", F.slice("words", start + 1, F.col("n")).alias("window"))
        found = laid if found is None else found.union(laid)
    windows = found.groupBy("id", "key", "start", "item").agg(F.first("window").alias("window"))
    windows = windows.withColumn("print", simhash(F.col("window")))

    looked_up = windows.select("*", F.explode(_blocks(F.col("print"))).alias("block"))
    reach = index.select("item", F.col("print").alias("item_print"), F.explode(_blocks(F.col("print"))).alias("block"))
    near = (looked_up.join(reach, ["item", "block"])
            .where(distance(F.col("print"), F.col("item_print")) <= RADIUS)
            .groupBy("id", "key", "start", "item").agg(F.first("window").alias("window")))
    total = F.aggregate("weighted", F.lit(0.0), lambda sum_, s: sum_ + s["weight"])
    shared = once(shingles_of(F.col("window")), lambda own: F.aggregate(
        "weighted", F.lit(0.0), lambda sum_, s: sum_ + F.when(F.array_contains(own, s["shingle"]), s["weight"]).otherwise(0.0)))
    return (near.join(index.select("item", "weighted"), "item").withColumn("similarity", shared / total)
            .where(F.col("similarity") >= least - 1e-9)
            .groupBy("id", "key", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
            .select("id", "key", "item", (-F.col("best.back")).alias("first_word"), "best.similarity"))


def benchmark_matches(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", least: float = 0.8) -> DataFrame:
    """One row per document and benchmark item in it: id, item, first_word and similarity.

    `similarity` is the share of the item's shingles found in the window, each
    weighted by how few items have it; pairs below `least` are left out.
    first_word is the window's place among the document's words, from 0; of
    several windows the most similar and then the first one counts.  Null and
    empty texts match nothing.  `items` has columns item_col and text.
    """
    rows = docs.select(F.col(id_col).alias("id"), _row_key(docs, id_col, text_col).alias("key"), words_of(F.col(text_col)).alias("words"))
    found = _matches(rows, items, item_col, least)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "first_word", "similarity")


def drop_contaminated(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", least: float = 0.8) -> DataFrame:
    """The input rows that hold no benchmark item; see `benchmark_matches`."""
    key = _row_key(docs, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), words_of(F.col(text_col)).alias("words"))
    held = materialise(_matches(rows, items, item_col, least).select("key").distinct(), "contaminated")
    packed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return packed.join(held, "key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
