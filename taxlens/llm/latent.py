"""A latent space of passages: a randomised singular value decomposition of their TF-IDF matrix.

Words are hashed to terms. The corpus is read twice, once to count terms and once to multiply the
terms' covariance with a random probe; neither the matrix nor the covariance is ever stored. Each
task adds up its part, and the parts are added in slices, so what reaches Spark's driver has a
fixed size whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taxlens.llm.arrays import NO_WORD, row_chunks, text_bytes, word_codes

_BITS = 14
TERMS = 1 << _BITS
_PASSAGE = 40  # words
_BLOCK = 4  # words; passages to search begin and end between blocks
_SLICES = 16
_PARTIAL = "slice int, part int, packed binary"


def worded_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    """Batch, first row, word codes and the rows' bounds among them, for runs of rows with any word."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for first, chunk, bounds in row_chunks(data, offsets):
            words, of_row = word_codes(chunk, bounds, NO_WORD)
            if len(words):
                yield batch, first, words, of_row


def terms_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - _BITS)).astype(np.int32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-12)


def _cuts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of `size` words begins and ends; the last of a row may be shorter."""
    stretches = -(-np.diff(bounds) // size)
    rows = np.repeat(np.arange(len(stretches)), stretches)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    firsts = bounds[rows] + nth * size
    return firsts, np.minimum(firsts + size, bounds[rows + 1])


def _sums(vectors: np.ndarray, terms: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sum of the terms' vectors from each first place to the next, in portions that fit a processor's cache."""
    out = np.empty((len(firsts), vectors.shape[1]), dtype=np.float32)
    ends = np.append(firsts[1:], len(terms))
    for at in range(0, len(firsts), 64):
        low, high = firsts[at], ends[min(at + 64, len(ends)) - 1]
        out[at : at + 64] = np.add.reduceat(vectors[terms[low:high]], firsts[at : at + 64] - low)
    return out


def _running(rows: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... rows, by groups of 64 rows; a plain cumulative sum down the columns is several times slower."""
    groups = np.zeros((len(rows) // 64 + 1, 64, rows.shape[1]), np.float32)
    flat = groups.reshape(-1, rows.shape[1])
    flat[1 : len(rows) + 1] = rows[: len(flat) - 1]
    for k in range(1, 64):
        groups[:, k] += groups[:, k - 1]
    groups[1:] += np.cumsum(groups[:-1, -1], axis=0)[:, None]
    return flat


def _partial(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = [p.astype(np.float32).tobytes() for p in np.array_split(total, _SLICES)]
    part = TaskContext.get().partitionId() % 64
    yield pa.RecordBatch.from_arrays([pa.array(range(_SLICES), pa.int32()), pa.array([part] * _SLICES, pa.int32()), pa.array(parts, pa.binary())], ["slice", "part", "packed"])


def _summed(partials: DataFrame) -> np.ndarray:
    """The sum of all tasks' arrays: first those of a part, then the parts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, packed in zip(batch["slice"].to_pylist(), batch["packed"], strict=True):
                values = np.frombuffer(packed.as_buffer(), dtype=np.float32)
                totals[piece] = totals[piece] + values if piece in totals else values.astype(np.float64)
        if totals:
            packed = [t.astype(np.float32).tobytes() for t in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([0] * len(totals), pa.int32()), pa.array(packed, pa.binary())], ["slice", "part", "packed"])

    added = partials.repartition("slice", "part").mapInArrow(add, _PARTIAL).repartition("slice").mapInArrow(add, _PARTIAL)
    rows = sorted(added.collect(), key=lambda r: r["slice"])
    return np.concatenate([np.frombuffer(r["packed"], dtype=np.float32) for r in rows]).astype(np.float64) if rows else np.zeros(0)


def latent_space(texts: DataFrame, rank: int = 128, general: int = 16, seed: int = 5) -> np.ndarray:
    """A vector per term; the sum of a passage's vectors is its place in the space.

    The space has the leading singular directions of the TF-IDF matrix over all passages of `texts` (text), each scaled to
    equal weight. The `general` strongest ones, which tell languages and styles apart rather than
    contents, are left out. Without any word, all vectors are zero.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS)
        for _, _, words, _ in worded_chunks(batches):
            total += np.bincount(terms_of(words), minlength=TERMS)
        yield from _partial(total)

    counts = _summed(texts.select("text").mapInArrow(count, _PARTIAL))
    if not counts.sum():
        return np.zeros((TERMS, 1), dtype=np.float32)
    # Rarity by occurrences; common words weigh next to nothing.
    weight = np.log1p(counts.sum() / (_PASSAGE * np.maximum(counts, 1))).astype(np.float32)
    probe = np.random.default_rng(seed).normal(size=(TERMS, rank)).astype(np.float32)
    weighted = probe * weight[:, None]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TERMS, rank), dtype=np.float32)
        for _, _, words, of_row in worded_chunks(batches):
            terms = terms_of(words)
            firsts, ends = _cuts(of_row, _PASSAGE)
            seen = _sums(weighted, terms, firsts)
            passage = np.repeat(np.arange(len(firsts)), ends - firsts)
            by_term = np.argsort(terms, kind="stable")
            ordered = terms[by_term]
            changes = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            total[ordered[changes]] += _sums(seen, passage[by_term], changes)
        yield from _partial((total * weight[:, None]).ravel())

    # The covariance C of the terms, seen through the probe P: C ~ CP (P'CP)^-1 (CP)'.
    seen = _summed(texts.select("text").mapInArrow(multiply, _PARTIAL)).reshape(TERMS, rank)
    inner = probe.T.astype(np.float64) @ seen
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    keep = values > 1e-9 * values.max()
    directions, strengths, _ = np.linalg.svd(seen @ vectors[:, keep] / np.sqrt(values[keep]), full_matrices=False)
    scaled = directions / np.maximum(strengths, 1e-9 * strengths[0]) * strengths[0] * weight[:, None]
    return scaled[:, general if len(strengths) > 2 * general else 0 :].astype(np.float32)


class PassageSearch:
    """Finds the passages closest to given texts, each among passages about as long as itself."""

    def __init__(self, space: np.ndarray, words: np.ndarray, bounds: np.ndarray):
        self.space = np.vstack([space, np.zeros((1, space.shape[1]), np.float32)])  # the last vector is that of no word
        places = unit(np.add.reduceat(space[terms_of(words)], bounds[:-1])) if len(bounds) > 1 else np.zeros((0, space.shape[1]), np.float32)
        # Passage lengths, in blocks: 2, 3, 4, 6, 8, 12, ...
        blocks = np.maximum(np.diff(bounds) / _BLOCK, 2)
        power = np.exp2(np.floor(np.log2(blocks)))
        sizes = (power * np.select([blocks < 1.25 * power, blocks < 1.75 * power], [1, 1.5], 2)).astype(np.int64)
        self.by_size = {int(size): (np.flatnonzero(sizes == size), places[sizes == size].T) for size in np.unique(sizes)}

    def near(self, words: np.ndarray, of_row: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Sought text, row, middle word and cosine of the passages at `cosine` or closer."""
        terms = np.append(terms_of(words), np.full(_BLOCK, TERMS, np.int32))
        firsts, ends = _cuts(of_row, _BLOCK)
        sums = self.space[terms[firsts]]
        for k in range(1, _BLOCK):
            sums += self.space[np.where(firsts + k < ends, terms[firsts + k], TERMS)]
        up_to = _running(sums)
        blocks = np.append(0, np.cumsum(-(-np.diff(of_row) // _BLOCK)))
        for size, (which, sought) in self.by_size.items():
            step = max(1, size // 4)
            own = np.diff(blocks)
            times = np.where(own > 0, 1 - (-np.maximum(own - size, 0) // step), 0)
            row = np.repeat(np.arange(len(own)), times)
            begin = blocks[row] + step * (np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times))
            end = np.minimum(begin + size, blocks[row + 1])
            for at in range(0, len(row), 4096):
                part = slice(at, at + 4096)
                cosines = unit(up_to[end[part]] - up_to[begin[part]]) @ sought
                passage, text = np.nonzero(cosines >= cosine)
                found = passage + at
                yield which[text], row[found], (firsts[begin[found]] + ends[end[found] - 1]) // 2, cosines[passage, text]
