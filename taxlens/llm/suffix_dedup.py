"""Removal of long byte strings that an earlier document already holds.

The suffixes of all texts are put in order only as far as the threshold length, by
passes over ever longer digits, and a suffix leaves as soon as its digit settles it:

1. Every window of `length` bytes names one anchor, the 16 bytes in it with the least hash, so
   equal windows name equal anchors. Neighbouring windows mostly share their anchor and form a
   segment. The first pass orders segments by anchor, then by content: a segment that an earlier
   block of documents holds is a repeat as a whole, and an anchor with a single content has no
   other windows to compare.
2. Where an anchor occurs in different contents, the last pass orders its single windows.

Equal groups of the last pass are the repeated windows. Digits are compared by 64-bit codes.
Blocks hold consecutive document ids, so "earlier" needs no ids in the shuffle.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.arrays import BYTE_CODES, mix, powers, row_chunks, text_bytes
from taxlens.llm.blocks import count_blocks, key_ranges, low_digits, unpack

_ANCHOR = 16
_BASE = 0x9E3779B97F4A7C15
#: Contents of one anchor that a block lists; beyond, it says "many" and all of them meet in the last pass.
_LISTED = 8
_LAST_ID = 2**63 - 1


def _anchor_codes(data: np.ndarray) -> np.ndarray:
    """A code for the 16 bytes from each position."""
    codes, size = BYTE_CODES[data], 1
    factor = powers(_BASE, _ANCHOR)
    while size < _ANCHOR:
        codes = codes[:-size] * factor[size] + codes[size:]
        size *= 2
    return codes


def _window_codes(anchors: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A code for the `length` bytes from each start, from the anchors that cover them."""
    code = np.zeros(len(starts), dtype=np.uint64)
    for k, at in enumerate([*range(0, length - _ANCHOR, _ANCHOR), length - _ANCHOR]):
        code += anchors[starts + at] * powers(_BASE + 2, 64)[k + 1]
    return mix(code)


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor codes of all positions; first and last window start, row, anchor and content of each segment."""
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return np.zeros(0, dtype=np.uint64), none, none, none, none.view(np.uint64), none.view(np.uint64)
    anchors = _anchor_codes(data)
    # The smallest hash in each window; the position below it breaks ties to the left.
    least = (anchors * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(anchors), dtype=np.uint64)
    size, width = 1, length - _ANCHOR + 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    # A window that runs over the end of its row belongs to no segment.
    steps = np.zeros(len(least) + 1, dtype=np.int64)
    long = np.flatnonzero(np.diff(offsets) >= length)
    steps[offsets[long]] += 1
    steps[offsets[long + 1] - length + 1] -= 1
    inside = np.cumsum(steps[:-1]) > 0
    change = np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]), [True]])
    edges = np.flatnonzero(change)
    firsts, lasts = edges[:-1], edges[1:] - 1
    real = inside[firsts]
    firsts, lasts = firsts[real], lasts[real]
    rows = np.searchsorted(offsets, firsts, side="right") - 1
    at = (least[firsts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = _window_codes(anchors, firsts, length) * np.uint64(_BASE) + _window_codes(anchors, lasts, length)
    return anchors, firsts, lasts, rows, mix(anchors[at]), mix(ends + (lasts - firsts).astype(np.uint64)) | np.uint64(1)


class _Block:
    """The segments of a block of documents and what is known about them."""

    def __init__(self, docs: pa.Table, length: int):
        self.data, self.offsets = text_bytes(docs["text"])
        self.length = length
        self.chunks, found = [], [[], [], [], [], []]
        for first, data, offsets in row_chunks(self.data, self.offsets):
            codes, firsts, lasts, rows, anchor, content = _segments(data, offsets, length)
            self.chunks.append((self.offsets[first], codes))
            for part, values in zip(found, (firsts + self.offsets[first], lasts + self.offsets[first], rows + first, anchor, content), strict=True):
                part.append(values)
        empty = np.zeros(0, dtype=np.int64)
        self.firsts, self.lasts, rows = (np.concatenate([empty, *x]) for x in found[:3])
        self.anchor, self.content = (np.concatenate([empty.view(np.uint64), *x]) for x in found[3:])
        self.ids = np.unique(docs["id"].to_numpy(), return_inverse=True)[1]  # equal ids are one document
        self.document = self.ids[rows]
        # Distinct segments by anchor, then content. Those of a crowded anchor share one question.
        order = np.lexsort((self.document, self.content, self.anchor))
        anchor, content = self.anchor[order], self.content[order]
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(order)]
        new = (new_anchor | np.concatenate([[True], content[1:] != content[:-1]])[: len(order)])
        which = np.cumsum(new) - 1
        self.repeated_here = np.zeros(len(order), dtype=bool)
        self.repeated_here[order] = self.document[order] > self.document[order][new][which] if len(order) else False
        of_anchor = (np.cumsum(new_anchor) - 1)[new]
        crowded = (np.bincount(of_anchor, minlength=1) > _LISTED)[of_anchor]
        asked = ~crowded | new_anchor[new]
        self.keys, self.contents = anchor[new][asked], np.where(crowded, np.uint64(0), content[new])[asked]
        self.question = np.zeros(len(order), dtype=np.int64)
        self.question[order] = (np.cumsum(asked) - 1)[which] if len(order) else 0

    def settle(self, answers: np.ndarray) -> None:
        """Take the answers of the first pass; `open_windows` are those left to the last one."""
        answer = answers[self.question] if len(self.question) else np.zeros(0, dtype=np.uint8)
        self.repeated = self.repeated_here | (answer == 1)
        left = np.flatnonzero(~self.repeated & (answer == 2))
        counts = self.lasts[left] - self.firsts[left] + 1
        self.open_windows = np.repeat(self.firsts[left] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        document = np.repeat(self.document[left], counts)
        codes = [np.zeros(0, dtype=np.uint64)]
        order = np.argsort(self.open_windows, kind="stable")
        self.open_windows, document = self.open_windows[order], document[order]
        starts = [start for start, _ in self.chunks]
        cuts = np.searchsorted(self.open_windows, [*starts, len(self.data) + 1])
        for k, (start, anchors) in enumerate(self.chunks):
            codes.append(_window_codes(anchors, self.open_windows[cuts[k] : cuts[k + 1]] - start, self.length))
        codes = np.concatenate(codes)
        order = np.lexsort((document, codes))
        ordered = codes[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(order)]
        self.windows = ordered[new]
        self.window = np.zeros(len(order), dtype=np.int64)
        self.window[order] = np.cumsum(new) - 1
        self.window_repeated_here = np.zeros(len(order), dtype=bool)
        if len(order):
            self.window_repeated_here[order] = document[order] > document[order][new][np.cumsum(new) - 1]


def _in_order(answers: pa.Table, step: int) -> np.ndarray:
    """The answers of one pass, in the order of the block's questions."""
    rows = np.flatnonzero(answers["step"].to_numpy() == step)
    rows = rows[np.argsort(answers["bucket"].to_numpy()[rows])]
    parts = unpack(answers["answer"], np.uint8)
    return np.concatenate([np.zeros(0, dtype=np.uint8), *(parts[i] for i in rows)])


def _questions(block: int, keys: np.ndarray, buckets: int, columns: dict) -> pa.Table:
    """Rows of (bucket, block, packed columns); each column is a function of the slice of a bucket."""
    parts = list(key_ranges(keys, buckets))
    made = {"bucket": pa.array([b for b, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32())}
    return pa.table(made | {name: pa.array([f(s).tobytes() for _, s in parts], pa.binary()) for name, f in columns.items()})


def _ask_segments(length: int, buckets: int):
    def ask(docs: pa.Table) -> pa.Table:
        own = _Block(docs, length)
        columns = {"keys": lambda s: low_digits(own.keys[s], buckets), "contents": lambda s: own.contents[s]}
        return _questions(docs["block"][0].as_py(), own.keys, buckets, columns)

    return ask


def _answer_segments(asked: pa.Table) -> pa.Table:
    """1: an earlier block holds the segment; 2: its anchor has other contents too; 0: neither."""
    keys, contents = unpack(asked["keys"], np.uint32), unpack(asked["contents"], np.uint64)
    sizes = [len(k) for k in keys]
    block, key, content = np.repeat(asked["block"].to_numpy(), sizes), np.concatenate(keys), np.concatenate(contents)
    order = np.lexsort((block, content, key))
    block, key, content = block[order], key[order], content[order]
    new_key = np.concatenate([[True], key[1:] != key[:-1]])
    new = new_key | np.concatenate([[True], content[1:] != content[:-1]])
    group = np.cumsum(new_key) - 1
    several = (np.bincount(group, weights=new) > 1) | (np.bincount(group, weights=content == 0) > 0)
    earlier = (block > block[new][np.cumsum(new) - 1]) & (content != 0)
    answer = np.empty(len(order), dtype=np.uint8)
    answer[order] = np.where(earlier, 1, np.where(several[group], 2, 0))
    return _answers(asked, answer, sizes, 1)


def _ask_windows(length: int, buckets: int):
    def ask(docs: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(docs, length)
        own.settle(_in_order(answers, 1))
        return _questions(docs["block"][0].as_py() if len(docs) else 0, own.windows, buckets, {"keys": lambda s: own.windows[s]})

    return ask


def _answer_windows(asked: pa.Table) -> pa.Table:
    """1: an earlier block holds the window; 0: none does."""
    keys = unpack(asked["keys"], np.uint64)
    sizes = [len(k) for k in keys]
    block, key = np.repeat(asked["block"].to_numpy(), sizes), np.concatenate(keys)
    order = np.lexsort((block, key))
    block, key = block[order], key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    answer = np.empty(len(order), dtype=np.uint8)
    answer[order] = block > block[new][np.cumsum(new) - 1]
    return _answers(asked, answer, sizes, 2)


def _answers(asked: pa.Table, answer: np.ndarray, sizes: list[int], step: int) -> pa.Table:
    parts = [a.tobytes() for a in np.split(answer, np.cumsum(sizes)[:-1])]
    return pa.table({"block": asked["block"], "bucket": asked["bucket"], "step": pa.array([step] * len(parts), pa.int32()), "answer": pa.array(parts, pa.binary())})


def _remove(length: int):
    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(docs, length)
        own.settle(_in_order(answers, 1))
        answer = _in_order(answers, 2)
        repeated = own.window_repeated_here | (answer[own.window] == 1 if len(own.window) else False)
        starts = np.concatenate([own.firsts[own.repeated], own.open_windows[repeated]])
        ends = np.concatenate([own.lasts[own.repeated], own.open_windows[repeated]]) + length
        steps = np.zeros(len(own.data) + 1, dtype=np.int32)
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends, -1)
        gone = np.cumsum(steps[:-1]) > 0
        # Maximal runs, cut where a row ends.
        edge = np.zeros(len(gone) + 1, dtype=bool)
        edge[own.offsets] = True
        before = np.concatenate([[False], gone])
        after = np.concatenate([gone, [False]])
        begins, stops = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
        rows = np.searchsorted(own.offsets, begins, side="right") - 1
        n_spans = np.bincount(rows, minlength=len(docs))
        span = pa.StructArray.from_arrays([pa.array(begins - own.offsets[rows]), pa.array(stops - own.offsets[rows])], ["start", "end"])
        kept = np.concatenate([[0], np.cumsum(~gone)])[own.offsets]
        rest = own.data[~gone].tobytes()
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_bytes": pa.array(np.diff(own.offsets)),
            "removed": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_spans)]), pa.int32()), span),
            "kept": pa.array([rest[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)], pa.binary()),
        })

    return remove


def _ordinal(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending bounds lie below a value, found in two steps."""
    if not bounds:
        return F.lit(0)
    width = isqrt(len(bounds)) + 1
    rows = [bounds[i : i + width] for i in range(0, len(bounds), width)]
    below = lambda xs: F.size(F.filter(xs, lambda b: b < value))
    row = below(F.array(*(F.lit(r[0]) for r in rows)))
    table = F.array(*(F.array(*map(F.lit, r)) for r in rows))
    return F.when(row == 0, 0).otherwise((row - 1) * width + below(F.get(table, row - 1)))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document (doc_id, text): n_bytes, the `removed` spans (start, end in bytes) and the `kept` bytes.

    A byte goes if it is covered by a string of `length` bytes that also starts in a document with a
    smaller doc_id; strings are judged on the input. Matches never cross documents. A NULL text is
    empty. Rows that share a doc_id are one document and do not shorten each other; rows without a
    doc_id come after all others.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"length must be at least {2 * _ANCHOR}")
    buckets = count_blocks(docs)
    own = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), "text")
    bounds = own.agg(F.percentile_approx("id", [i / buckets for i in range(1, buckets)] or [0.5], 20 * buckets)).first()[0] if buckets > 1 else []
    blocks = own.withColumn("block", _ordinal(F.col("id"), sorted(set(bounds or []))).cast("int"))
    answer = "block int, bucket int, step int, answer binary"
    segments = (
        blocks.groupBy("block").applyInArrow(_ask_segments(length, buckets), "bucket int, block int, keys binary, contents binary")
        .groupBy("bucket").applyInArrow(_answer_segments, answer)
    )
    windows = (
        blocks.groupBy("block").cogroup(segments.groupBy("block"))
        .applyInArrow(_ask_windows(length, buckets), "bucket int, block int, keys binary")
        .groupBy("bucket").applyInArrow(_answer_windows, answer)
    )
    return blocks.groupBy("block").cogroup(segments.unionByName(windows).groupBy("block")).applyInArrow(
        _remove(length), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def suffix_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many go in how many spans, and the SHA-256 of the rest."""
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
