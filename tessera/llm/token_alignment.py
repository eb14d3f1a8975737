"""Align two tokenizers over a corpus: which of their tokens cover the same bytes.

Both tokenizers cut a text into stretches of bytes.  Where two cuts fall on the
same byte, the text splits into groups that both describe in full; tokens that
share a byte are linked.  How often two ids are linked in the whole corpus says
which id of one vocabulary stands best for an id of the other.

Batches are handled as Arrow columns.  Token lists become flat columns with the
number of their document; a running sum of token lengths gives each token's
end, and a join of both sides on (document, end) finds the shared cuts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm import text_arrays as ta
from tessera.llm.storage import materialise
from tessera.sources.tables import read_table


def _lists(ids: Iterable[np.ndarray]) -> pa.ListArray:
    each = [np.asarray(one, dtype=np.int32) for one in ids]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, each)]), pa.int32()), pa.array(np.concatenate(each or [np.zeros(0, np.int32)])))


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies: printable Latin-1 for itself, then from U+0100 on."""
    itself = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in itself]
    return {chr(b): b for b in itself} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary in the JSON form of the tokenizers library.  Texts get a leading space.

    Merges of such a vocabulary are numbered like the tokens they make, so the
    ids alone say which merge comes first.  Special tokens are plain text.
    """
    #: How text is cut before merging.
    pieces = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        letters = _byte_letters()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"]}
        self.ids = {bytes(letters[c] for c in name): i for name, i in model["model"]["vocab"].items() if name not in special}

    @cached_property
    def _loaded(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=self.pieces, mergeable_ranks=self.ids, special_tokens={})

    @cached_property
    def token_bytes(self) -> pa.Array:
        names = [b""] * (max(self.ids.values()) + 1)
        for name, i in self.ids.items():
            names[i] = name
        return pa.array(names, pa.binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        return _lists(self._loaded.encode_to_numpy(" " + text, disallowed_special=()) for text in texts)

    def __getstate__(self) -> dict:
        return {"ids": self.ids}


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()

    @cached_property
    def _loaded(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def token_bytes(self) -> pa.Array:
        sp = self._loaded
        names = map(sp.id_to_piece, range(sp.get_piece_size()))
        return pa.array([bytes([int(name[3:5], 16)]) if sp.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)], pa.binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        return _lists(self._loaded.encode(texts, num_threads=1))

    def __getstate__(self) -> dict:
        return {"model": self.model}


Vocabulary = ByteTokenizer | PieceTokenizer


#: A cut is named by one number: its document's, times this, plus the bytes before it there.
_FAR = 1 << 40


def _ends(tokens: pa.ListArray, lengths: pa.Array, name: str) -> pa.Table:
    """One row per token: the cut where it ends, and its place among all tokens."""
    doc = pc.list_parent_indices(tokens).to_numpy()
    running = pc.cumulative_sum(pc.take(lengths, pc.list_flatten(tokens))).to_numpy()
    before = np.concatenate([[0], running])[tokens.offsets.to_numpy()]
    return pa.table({"cut": doc * _FAR + running - before[doc], name: np.arange(len(doc))})


def _whole(texts: pa.Array, *sides: tuple[pa.ListArray, pa.Array]) -> np.ndarray:
    """Which texts, after a space, are what their tokens of both sides spell; empty texts are not."""
    spelled = [pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, pc.take(names, tokens.values)), b"") for tokens, names in sides]
    wanted = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    same = pc.and_(*(pc.equal(s, wanted) for s in spelled))
    return pc.and_(same, pc.greater(pc.binary_length(texts), 0)).to_numpy(zero_copy_only=False)


def _where(kept: np.ndarray, tokens: pa.ListArray) -> pa.ListArray:
    """The same lists, empty where `kept` is false."""
    sizes = np.diff(tokens.offsets.to_numpy())
    ends = np.concatenate([[0], np.cumsum(sizes * kept)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.values.filter(pa.array(np.repeat(kept, sizes))))


class Aligner:
    """Aligns one batch of texts; `written` maps a token number and what follows it to text."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.sides = [first, second]
        self.lengths = [pc.binary_length(v.token_bytes).cast(pa.int64()) for v in self.sides]
        self.size = max(map(len, self.lengths))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.size)])

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Columns n_a, n_b, n_groups, n_links, groups_sha256, groups and links; see `align`."""
        texts = texts.fill_null("")
        tokens = [side.encode(texts.to_pylist()) for side in self.sides]
        kept = _whole(texts, *((t, side.token_bytes) for t, side in zip(tokens, self.sides, strict=True)))
        if not kept.all():
            tokens = [_where(kept, t) for t in tokens]
        a, b = (_ends(t, lengths, name) for t, lengths, name in zip(tokens, self.lengths, "ab", strict=True))
        cuts = a.join(b, "cut", join_type="full outer", use_threads=False)
        cuts = cuts.take(np.argsort(cuts["cut"].to_numpy(), kind="stable"))
        doc = cuts["cut"].to_numpy() // _FAR
        shared = pc.and_(cuts["a"].is_valid(), cuts["b"].is_valid()).to_numpy()
        # Between two cuts lies the overlap of one token of each side: those that end next.
        ids = [pc.take(t.values, pc.fill_null_backward(cuts[name])).to_numpy().astype(np.int64) for t, name in zip(tokens, "ab", strict=True)]
        pairs = pa.table({"doc": doc, "pair": (ids[0] << 32) | ids[1]}).group_by(["doc", "pair"], use_threads=False).aggregate([("pair", "count")])
        pairs = pairs.take(np.argsort(pairs["doc"].to_numpy(), kind="stable")).combine_chunks()
        links = pa.StructArray.from_arrays([pairs["pair"].combine_chunks(), pairs["pair_count"].combine_chunks()], names=["pair", "times"])
        per_doc = lambda docs: np.bincount(docs, minlength=len(texts))
        bounds = np.concatenate([[0], np.cumsum(per_doc(pairs["doc"].to_numpy()))]).astype(np.int32)
        lasts = [cuts[name].filter(pa.array(shared)).to_numpy() for name in "ab"]
        groups = [text[:-1] for text in self._written(tokens, lasts).to_pylist()]
        digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
        return {"n_a": pc.list_value_length(tokens[0]).cast(pa.int64()), "n_b": pc.list_value_length(tokens[1]).cast(pa.int64()),
                "n_groups": pa.array(per_doc(doc[shared])), "n_links": pa.array(per_doc(doc)),
                "groups_sha256": pa.array(digests, pa.string()), "groups": pa.array(groups, pa.string()), "links": pa.ListArray.from_arrays(pa.array(bounds), links)}

    def _written(self, tokens: list[pa.ListArray], lasts: list[np.ndarray]) -> pa.Array:
        """Each text's groups as a1,a2|b1;a3|b2,b3; from the last token of each group on both sides."""
        parts = np.empty(sum(len(t.values) for t in tokens), dtype=np.int64)
        ends = [last + 1 for last in lasts]
        for side, (t, mark) in enumerate(zip(tokens, (1, 2), strict=True)):
            place = np.arange(len(t.values))
            group = np.searchsorted(lasts[side], place)
            # Of the other side's tokens, those of earlier groups come before; the first side's own group does, too.
            other = np.concatenate([[0], ends[1 - side]])[group + side]
            follows = np.zeros(len(place), dtype=np.int64)
            follows[lasts[side]] = mark
            parts[place + other] = t.values.to_numpy() + follows * self.size
        offsets = tokens[0].offsets.to_numpy() + tokens[1].offsets.to_numpy()
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pc.take(self.written, pa.array(parts))), "")


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_KINDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _record(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns.values()), names=list(columns))


def align(docs: DataFrame, first: Vocabulary, second: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, n_a, n_b, n_groups, n_links, groups_sha256, groups and links.

    n_a and n_b count the tokens of both vocabularies, n_groups the shortest
    stretches that both cut out, and n_links the pairs of tokens that share a
    byte.  `groups` writes the ids of each stretch, as 5,7|9;3|4,4.  `links`
    holds each pair of linked ids once, with its number of times: pair is the
    first id times 2**32 plus the second.

    A text that is null or empty, or that a vocabulary can't spell exactly, has
    no tokens: zeros, an empty digest and no links.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        for batch in batches:
            for part in ta.slices(batch, "text"):
                yield _record(**{id_col: part.column("id")}, **aligner.align(part.column("text")))

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(aligned, f"`{id_col}` {kind}, {_KINDS}, groups string, links array<struct<pair: long, times: long>>")


def _in_chunks(first: Vocabulary, second: Vocabulary):
    """Aligned rows whose links name a place in a list of pairs, which a chunk of rows shares and its first row holds."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in ta.slices(batch, "text"):
                found = aligner.align(part.column("text"))
                del found["groups"]
                links = found.pop("links")
                named, times = links.values.field("pair").dictionary_encode(), links.values.field("times")
                totals = pa.table({"pair": named.dictionary, "place": np.arange(len(named.dictionary))}).append_column(
                    "times", pa.array(np.bincount(named.indices.to_numpy(), times.to_numpy(), len(named.dictionary)).astype(np.int64)))
                pairs = [totals.to_pylist(), *[None] * (len(part) - 1)]
                yield _record(chunk=pa.array([chunk] * len(part), pa.int64()), id=part.column("id"), **found,
                              places=pa.ListArray.from_arrays(links.offsets, named.indices), times=pa.ListArray.from_arrays(links.offsets, times),
                              pairs=pa.array(pairs, pa.list_(pa.struct([("pair", pa.int64()), ("place", pa.int64()), ("times", pa.int64())]))))
                chunk += 1
    return aligned


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each row's links, in a stream where a chunk's counts come before its rows."""
    n = best = np.zeros(0, np.int64)
    for batch in batches:
        known = batch.column("known")
        heads = np.flatnonzero(known.is_valid().to_numpy(zero_copy_only=False))
        for a, b in zip([0, *heads], [*heads, len(batch)], strict=True):
            rows = batch.slice(a, b - a)
            if b > a and rows.column("known")[0].is_valid:
                counts = rows.column("known")[0].values
                n, best = counts.field("n").to_numpy(), counts.field("best").to_numpy(zero_copy_only=False)
                rows = rows.slice(1)
            places, times = (pc.list_flatten(rows.column(c)).to_numpy() for c in ("places", "times"))
            owner = pc.list_parent_indices(rows.column("places")).to_numpy()
            n_best, count_sum = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            np.add.at(n_best, owner, times * best[places])
            np.add.at(count_sum, owner, times * n[places])
            yield _record(id=rows.column("id"), **{c: rows.column(c) for c in _COUNTS}, n_best=pa.array(n_best), count_sum=pa.array(count_sum))


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: pair, n, and whether no other first id has more with the same second id.

    `links` has pair and times, as in `align`, in any number of rows for a pair.
    """
    counts = materialise(links.groupBy("pair").agg(F.sum("times").alias("n")), "link-counts")
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_corpus(docs: DataFrame, first: Vocabulary, second: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts and digest of `align`, with n_best and count_sum.

    n_best counts the links that are the most frequent of the corpus for their
    second id, ties included; count_sum adds up how often the corpus has each link.

    Rows are counted in chunks of about a megabyte of text.  Only a chunk's
    different pairs are looked up in the corpus counts, never each document's.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = materialise(texts.mapInArrow(_in_chunks(first, second), f"chunk long, id {kind}, {_KINDS}, places array<int>, times array<long>, "
                                           "pairs array<struct<pair: long, place: long, times: long>>"), "aligned")
    pairs = aligned.select("chunk", F.inline("pairs"))
    known = (pairs.join(link_counts(pairs), "pair").groupBy("chunk")
             .agg(F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("known")))
    rows = aligned.drop("pairs").unionByName(known, allowMissingColumns=True)
    return (rows.repartition("chunk").sortWithinPartitions("chunk", F.col("known").isNull())
            .mapInArrow(_add_up, f"id {kind}, {_KINDS}, n_best long, count_sum long").withColumnRenamed("id", id_col))


def aligned_documents(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's alignment between a byte-level and a piece vocabulary from the folder `tokenizers`.

    The folder defaults to the one that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_corpus(read_table(spark, source_dir, "documents"), ByteTokenizer(os.path.join(folder, "byte_bpe_50k.json")),
                        PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model")))
