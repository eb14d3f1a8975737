"""Group documents whose sets of word n-grams are nearly the same, exactly.

Two sets with a Jaccard similarity of at least the threshold differ in at most
D members, a number that follows from their sizes.  Cut the range of hashes
into D + q parts and let one global token order per part put that part's
tokens first.  The two sets then share the whole prefix, all tokens of the
part, under at least q of these orders.  A document drops the q - 2 orders
with its shortest prefixes, which say least; the two longest shared prefixes
are never among them, so similar documents meet under two orders or more.

Documents that meet others under a single order are left out.  The rest are
compared by a parity bitmap, which can only understate their difference, and
the pairs that pass are verified on the whole sets.  Of a group of near copies
only a spanning tree is verified; pairs that the tree leaves in different
components follow in a second pass, if they meet under two orders.  Documents
with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import text_arrays as ta
from tessera.llm.components import connected_components
from tessera.llm.repeats import groups, keyed
from tessera.llm.storage import likely_listed, materialise
from tessera.sources.tables import read_table

BITMAP = 512
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct n-word shingles of each text, A-Z lower-cased.

    A text with fewer words has its whole sequence as the only shingle, one
    without words has none.
    """
    texts = ta.Texts(column)
    texts.data = _LOWER[texts.data]
    starts, ends, bounds = texts.words()
    words = texts.word_hashes(starts, ends)
    grams, prefix = ta.gram_hashes(words, n), ta.prefix_hash(words)
    return [np.unique(grams[a:b - n + 1]) if b - a >= n else ta.stretch_hash(prefix, np.array([a]), np.array([b]))[:b - a]
            for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]


def set_name(tokens: np.ndarray) -> int | None:
    """One number for a whole set; none for an empty one."""
    return int(ta.stretch_hash(ta.prefix_hash(tokens), np.array([0]), np.array([len(tokens)])).view(np.int64)[0]) if len(tokens) else None


def bitmap(tokens: np.ndarray) -> bytes:
    return np.packbits(np.bincount((tokens % np.uint64(BITMAP)).astype(np.int64), minlength=BITMAP) & 1).tobytes()


class Orders:
    """The prefixes by which sets of similar size find each other, for a threshold in percent.

    Sizes are cut into ranges, each twice as wide as the one before.  One family
    of orders serves the pairs inside a range, another those across its upper
    border, which only sets near that border need.
    """

    def __init__(self, percent: int, spare: float = 0.35):
        if not 67 <= percent <= 100:
            raise ValueError("the similarity must lie between 67 and 100 percent")  # below, small sets have too few members for two orders
        self.percent, self.spare = percent, spare

    def most_different(self, both: np.ndarray | int):
        """Largest symmetric difference of two similar sets with so many members together."""
        return both * (100 - self.percent) // (100 + self.percent)

    def prefixes(self, tokens: np.ndarray) -> np.ndarray:
        size = len(tokens)
        level = (size - 1).bit_length()
        top, below = 1 << level, 1 << level >> 1
        smallest, largest = -(-size * self.percent // 100), size * 100 // self.percent
        across = lambda border: border + border * 100 // self.percent
        keys = [self._prefixes(tokens, 2 * level, 2 * top, size + min(largest, top))]
        if largest > top:
            keys.append(self._prefixes(tokens, 2 * level + 1, across(top), size + largest))
        if smallest <= below:
            keys.append(self._prefixes(tokens, 2 * level - 1, across(below), size + below))
        return np.concatenate(keys)

    def _prefixes(self, tokens: np.ndarray, family: int, most: int, both: int, attempt: int = 0) -> np.ndarray:
        """Prefixes under one family of orders, made for pairs with `most` members together; this set's pairs have `both`."""
        differ, own = self.most_different(most), self.most_different(both)
        if not own:  # only an equal set could be similar
            return np.zeros(0, np.uint64)
        parts = differ + 2 + int(self.spare * differ)
        mixed = ta.mix(tokens + np.uint64(attempt + 1))
        part = (((mixed >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(parts, dtype=np.uint64)
        np.add.at(sums, part, ta.mix(mixed))
        length = np.bincount(part, minlength=parts)
        chosen = np.argsort(length, kind="stable")[parts - own - 2:]
        some = chosen[length[chosen] > 0]
        keys = ta.mix(sums[some] + ta.mix(some.astype(np.uint64) + np.uint64((family << 48) + (attempt << 40) + 1)))
        if len(some) < len(chosen):  # two sets may share just empty prefixes, and then both come here
            keys = np.concatenate([keys, self._prefixes(tokens, family, most, both, attempt + 1)])
        return keys


def _describe(n: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text"):
                sets = shingle_sets(part.column("text"), n)
                yield pa.record_batch([part.column("doc"), pa.array(map(set_name, sets), pa.int64()), pa.array(map(len, sets), pa.int64()),
                                       pa.array(map(bitmap, sets), pa.binary())], names=["doc", "node", "n", "bits"])
    return describe


def _prefix_keys(n: int, percent: int):
    def prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = Orders(percent)
        for batch in batches:
            for part in ta.slices(batch, "text"):
                sets = {set_name(s): s for s in shingle_sets(part.column("text"), n) if len(s)}
                keys = [orders.prefixes(s) for s in sets.values()]
                yield pa.record_batch([np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64),
                                       np.repeat(np.array(list(sets), np.int64), list(map(len, keys)))], names=["key", "node"])
    return prefix_keys


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and node, one of each that shares its key with another node."""
    keys = nodes = np.zeros(0, np.int64)
    met = np.zeros(0, bool)
    for batch in batches:
        # The last row waits for the next batch, which may go on with its key.
        keys, nodes = (np.concatenate([held, batch.column(c).to_numpy()]) for held, c in ((keys, "key"), (nodes, "node")))
        met = np.concatenate([met, np.zeros(len(batch), bool)])
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])[:len(keys)]
        keys, nodes, met = keys[new], nodes[new], met[new]
        same = keys[1:] == keys[:-1]
        met[1:] |= same
        met[:-1] |= same
        yield pa.record_batch([keys[:-1][met[:-1]], nodes[:-1][met[:-1]]], names=["key", "node"])
        keys, nodes, met = keys[-1:], nodes[-1:], met[-1:]
    yield pa.record_batch([keys[met], nodes[met]], names=["key", "node"])


def _candidates(percent: int, every: bool):
    """Pairs of one key that the bitmaps allow: a spanning forest of them, or every one between two roots."""
    orders = Orders(percent)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in groups(batches):
            keys, nodes, sizes, roots = (shard.column(c).to_numpy() for c in ("key", "node", "n", "root"))
            bits = np.frombuffer(b"".join(shard.column("text").to_pylist()), dtype=np.uint64).reshape(len(keys), -1)
            found: list[tuple[np.ndarray, np.ndarray]] = []
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False):
                rest, reached = np.arange(a, b), []
                while len(rest):
                    if reached:
                        at = reached.pop()
                    else:
                        at, rest = rest[0], rest[1:]
                    differ = np.bitwise_count(bits[rest] ^ bits[at]).sum(axis=1)
                    near = (differ <= orders.most_different(sizes[rest] + sizes[at])) & (roots[rest] != roots[at])
                    found.append((np.full(near.sum(), nodes[at]), nodes[rest[near]]))
                    if not every:
                        reached += rest[near].tolist()
                        rest = rest[~near]
            pairs = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ([], []))]
            yield pa.record_batch([np.minimum(*pairs), np.maximum(*pairs)], names=["a", "b"])
    return candidates


def _verify(n: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text_b"):
                one, two = shingle_sets(part.column("text_a"), n), shingle_sets(part.column("text_b"), n)
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, two, strict=True)]
                linked = [100 * s >= percent * (len(x) + len(y) - s) for s, x, y in zip(shared, one, two, strict=True)]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return verify


def _rooted(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Every row's document, node, set size and component: columns doc, node, n, root."""
    described = materialise(texts.mapInArrow(_describe(shingle), "doc long, node long, n long, bits binary"), "sets")
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("bits").alias("text"))
    # The keys are by far the largest table.  They go straight into their one exchange and are never stored.
    met = materialise(texts.mapInArrow(_prefix_keys(shingle, percent), "key long, node long").repartition("key")
                      .sortWithinPartitions("key", "node").mapInArrow(_met, "key long, node long"), "met")
    needed = materialise(nodes.join(met.groupBy("node").count().where("count > 1").drop("count"), "node"), "compared")
    met = materialise(met.join(needed.drop("doc"), "node"), "buckets")

    # An id can stand for several texts, so the name of the set decides after all.
    wanted = needed.select("doc", F.col("node").alias("wanted"))
    with_text = likely_listed(texts, wanted, "doc").join(wanted, "doc").mapInArrow(_name(shingle, "text", "wanted"), "text string, wanted long, node long")
    whole = materialise(with_text.where("node = wanted").select("node", "text"), "texts")

    def verified(rooted: DataFrame, every: bool) -> DataFrame:
        pairs = (rooted.repartition("key").sortWithinPartitions("key", "node")
                 .mapInArrow(_candidates(percent, every), "a long, b long").groupBy("a", "b").count())
        if every:  # a spanning tree may show a pair under one of its orders only
            pairs = pairs.where("count > 1")
        return (pairs.drop("count").join(whole.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                .join(whole.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                .mapInArrow(_verify(shingle, percent), "a long, b long"))

    links = materialise(verified(met.withColumn("root", F.col("node")), every=False), "similar")
    roots = connected_components(links)
    rooted = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    more = materialise(verified(rooted, every=True), "similar")
    if not more.isEmpty():
        roots = connected_components(links.union(more))
    return described.join(roots, "node", "left").select("doc", "node", "n", F.coalesce("root", "node").alias("root"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                   percent: int = 80) -> DataFrame:
    """One row per input row: the id, n_shingles and component_id.

    Two documents are linked when their sets of `shingle`-word shingles have a
    Jaccard similarity of at least `percent` / 100; component_id is the
    smallest id that can be reached by links.  All such links count, whatever
    the size of a group.  Null and empty texts have no shingles and are linked
    with nothing.  Repeated ids with different texts are separate documents.  A
    null id sorts before all others.
    """
    joined = _rooted(keyed(docs, id_col, text_col), shingle, percent)
    smallest = materialise(joined.where("node is not null").groupBy("root").agg(F.min("doc").alias("smallest")), "components")
    number = lambda c: F.when(F.col(c) != -(1 << 63), F.col(c))
    return (joined.join(smallest, "root", "left")
            .select(number("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("node").isNull(), number("doc")).otherwise(number("smallest")).alias("component_id")))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                  percent: int = 80) -> DataFrame:
    """The input rows without near copies: of each group as in `similar_groups`, the row with the smallest id.

    Rows without words stay, whatever their number.
    """
    rooted = _rooted(keyed(docs, id_col, text_col), shingle, percent)
    first = materialise(rooted.where("node is not null").groupBy("root").agg(F.min(F.struct("doc", "node")).alias("kept"))
                        .select("kept.*"), "kept")
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.struct("*").alias("row"), number.alias("doc"))
    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("doc", T.LongType()), T.StructField("node", T.LongType())])
    named = rows.mapInArrow(_name(shingle, "row", "doc", inside=text_col), schema)
    kept = named.join(first, ["doc", "node"], "left_semi").dropDuplicates(["doc", "node"])
    return kept.unionByName(named.where("node is null")).select("row.*")


def _name(n: int, *kept: str, inside: str | None = None):
    """Rows with the number of their set of shingles as `node`; the text may be a field `inside` the row column."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if inside:
                batch = batch.append_column("text", pc.struct_field(batch.column("row"), inside))
            for part in ta.slices(batch, "text"):
                names = pa.array(map(set_name, shingle_sets(part.column("text"), n)), pa.int64())
                yield pa.record_batch([*(part.column(c) for c in kept), names], names=[*kept, "node"])
    return name


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the size of its set of 3-word shingles and its group at 90 percent similarity."""
    return similar_groups(read_table(spark, source_dir, "documents"), shingle=3, percent=90)
