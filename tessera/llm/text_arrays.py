"""Vectorised text primitives for Arrow batches: words, rolling hashes, anchors.

Everything works on the UTF-8 bytes of many documents at once.  A rolling hash
is a polynomial over random 64-bit values modulo 2**64: with prefix sums the
hash of any stretch is one subtraction and one multiplication, so the hashes
of all words, word windows or byte windows of a batch take a few array passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, hence invertible modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Words are split at these bytes only: space, tab, line feed, vertical tab, form feed, return.
SEPARATORS = b" \t\n\v\f\r"
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power(which: str, n: int) -> np.ndarray:
    """The first n powers of the base ("up") or of its inverse ("down")."""
    if len(_powers[which]) < n:
        steps = np.full(max(n, 1 << 16), _BASE if which == "up" else _BASE_INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which `stretch_hash` reads the hash of any stretch."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power("up", len(values)), out=out[1:])
    return out


def stretch_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair; equal stretches have equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * _power("down", len(prefix))[starts])


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n consecutive values; shorter input gives none."""
    if len(values) < n:
        return np.zeros(0, dtype=np.uint64)
    prefix = prefix_hash(values)
    return mix((prefix[n:] - prefix[:-n]) * _power("down", len(prefix))[:len(prefix) - n])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


class Texts:
    """The UTF-8 bytes of several texts on end, with the bounds of each; null counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        self.data = whole[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the word number at which each text begins."""
        inside = np.zeros(len(self.data) + 2, dtype=np.int8)
        inside[1:-1] = _IS_WORD[self.data]
        change = np.diff(inside)
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        # A word that runs across the border of two texts is two words.
        borders = self.bounds[1:-1]
        borders = np.unique(borders[(borders > 0) & (borders < len(self.data))])
        split = borders[(inside[borders] == 1) & (inside[borders + 1] == 1)]
        if len(split):
            starts = np.sort(np.concatenate([starts, split]))
            ends = np.sort(np.concatenate([ends, split]))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return stretch_hash(prefix_hash(byte_values(self.data)), starts, ends)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `limit` bytes of text, to bound memory.

    One text longer than the limit forms a slice of its own and stays whole.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > begin and held + size > limit:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < len(sizes):
        yield batch.slice(begin)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values, by doubling."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def anchored_runs(values: np.ndarray, bounds: np.ndarray, window: int, gram: int,
                  piece: int = 1 << 22) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of each text into runs that share one anchor.

    A window's anchor is its `gram`-long stretch with the smallest hash (the
    rightmost of equals), so it depends on the window's content alone: equal
    windows, wherever they stand, have equal anchors.  Returns for every run
    the anchor's hash, the first window's start and the last window's start.
    Windows that would cross the bounds of a text are left out.
    """
    keys, firsts, lasts = [], [], []
    for begin in range(0, max(0, len(values) - window + 1), piece):
        part = values[begin:begin + piece + window - 1]
        hashes = gram_hashes(part, gram)
        place = np.arange(len(hashes), dtype=np.uint64)
        low = np.uint64((1 << 24) - 1)
        anchor = (low - (sliding_minimum((hashes & ~low) | (low - place), window - gram + 1) & low)).astype(np.int64)
        inner = bounds[(bounds > begin) & (bounds < begin + len(part))] - begin
        crossing = np.zeros(len(anchor) + 1, dtype=np.int64)
        np.add.at(crossing, np.maximum(inner - window + 1, 0), 1)
        np.add.at(crossing, np.minimum(inner, len(anchor)), -1)
        anchor[np.cumsum(crossing[:-1]) > 0] = -1
        change = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
        first, last = change[:-1], change[1:] - 1
        own = anchor[first] >= 0
        first, last = first[own], last[own]
        keys.append(hashes[anchor[first]])
        firsts.append(first + begin)
        lasts.append(last + begin)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(lasts)
