"""Hard negatives: rows of another label that look almost as similar to an anchor as its positives.

Anchors and candidates form a grid of tiles; a task multiplies one tile of each by Strassen's method and
keeps only the best few scores of each anchor, in heaps that merge into those of the other tiles. A first turn
finds the positives. They set the windows of scores from which a second turn takes the negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlens.session import scratch_dir

#: Rows on each side of a tile, and the anchors and candidates that a task multiplies at once.
TILE_ROWS = 16_384
PIECE = 1024, 4096
#: Blocks with a side up to this are multiplied directly.
_DIRECT = 32
_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b of int64 matrices, exact as long as the results fit in 64 bits."""
    inner = a.shape[1]
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * inner
    # Until `inner` is small, each halving at most doubles the entries, so no sum on the way exceeds inner * most.
    # Below 2**53 all of them are exact in floating point, which is faster.
    if inner * most < 2**53:
        return _halved(a.astype(np.float64), b.astype(np.float64)).astype(np.int64)
    return _halved(a, b)


def _halved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Seven products of half the size replace eight; odd sides get a row or column of zeros."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= _DIRECT:
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return _halved(a, b)[:rows, :columns]
    r, i, c = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = _halved(a11 + a22, b11 + b22)
    m2 = _halved(a21 + a22, b11)
    m3 = _halved(a11, b12 - b22)
    m4 = _halved(a22, b21 - b11)
    m5 = _halved(a11 + a12, b22)
    m6 = _halved(a21 - a11, b11 + b12)
    m7 = _halved(a12 - a22, b21 + b22)
    out = np.empty((rows, columns), dtype=a.dtype)
    out[:r, :c] = m1 + m4 - m5 + m7
    out[:r, c:] = m3 + m5
    out[r:, :c] = m2 + m4
    out[r:, c:] = m1 - m2 + m3 + m6
    return out


def _keys(scores: np.ndarray, able: np.ndarray) -> np.ndarray:
    """Scores as keys that differ within a row, as the column is part of them: of equal scores, the first has the highest key."""
    width = scores.shape[1]
    return np.where(able, scores * width + np.arange(width - 1, -1, -1), _NONE)


class Heaps:
    """The `size` highest scores of each row and whose they are; ties go to the smaller id."""

    def __init__(self, rows: int, size: int):
        self.scores, self.ids = np.full((rows, size), _NONE), np.zeros((rows, size), dtype=np.int64)

    def push(self, rows: slice, keys: np.ndarray, ids: np.ndarray) -> None:
        """Offer some rows keys of a matrix of scores that had one column for each of the ascending `ids`."""
        size, width = self.scores.shape[1], len(ids)
        if keys.shape[1] > size:
            keys = np.partition(keys, -size, axis=1)[:, -size:]
        found = keys != _NONE
        scores = np.hstack([self.scores[rows], np.where(found, keys // width, _NONE)])
        ids = np.hstack([self.ids[rows], np.where(found, ids[width - 1 - keys % width], 0)])
        # Negated bits reverse the order without overflow.
        order = np.lexsort((ids, ~scores))[:, :size]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    rows = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    lengths = rows.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(rows), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


def _matrices(anchors: pa.Table, candidates: pa.Table, width: int, piece: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a tile, those of anchors as rows and those of candidates as columns."""
    left, right = _matrix(anchors["vector"], width), _matrix(candidates["vector"], width).T
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    if most * piece[1] >= 2**62:
        raise ValueError("the inner products of these vectors are too large: scale the vectors down")
    return left, right


def _products(left: np.ndarray, right: np.ndarray, rows: range, columns: range, piece: tuple[int, int]):
    """(rows, columns, scores) for each piece of the product of some rows and columns."""
    for first in range(rows.start, rows.stop, piece[0]):
        some = slice(first, min(first + piece[0], rows.stop))
        for at in range(columns.start, columns.stop, piece[1]):
            others = slice(at, min(at + piece[1], columns.stop))
            yield some, others, strassen(left[some], right[:, others])


def _find_positives(width: int, piece: tuple[int, int], size: int):
    def find(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        anchors, candidates = anchors.sort_by("label"), candidates.sort_by([("label", "ascending"), ("vec_id", "ascending")])
        own, ids, labels = anchors["vec_id"].to_numpy(), candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        left, right = _matrices(anchors, candidates, width, piece)
        heaps = Heaps(len(own), size)
        # Only vectors of the same label can be positives, so only those are multiplied.
        own_labels = anchors["label"].to_numpy()
        asked = np.unique(own_labels)
        bounds = [np.searchsorted(sorted_labels, asked, end) for sorted_labels in (own_labels, labels) for end in ("left", "right")]
        for start, stop, first, end in zip(*bounds, strict=True):
            for rows, columns, scores in _products(left, right, range(start, stop), range(first, end), piece):
                heaps.push(rows, _keys(scores, own[rows, None] != ids[columns]), ids[columns])
        row, place = np.nonzero(heaps.scores != _NONE)
        return pa.table({"anchor_id": own[row], "positive_id": heaps.ids[row, place], "positive_score": heaps.scores[row, place]})

    return find


def _find_negatives(width: int, piece: tuple[int, int], size: int, low: int, high: int):
    def find(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        own, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        left, right = _matrices(anchors, candidates, width, piece)
        positives = anchors["positives"].combine_chunks() if len(own) else pa.array([], anchors["positives"].type)
        counts = positives.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        pair = np.arange(counts.max(initial=0)) < counts[:, None]
        pair_ids, pair_scores = np.zeros(pair.shape, dtype=np.int64), np.zeros(pair.shape, dtype=np.int64)
        pair_ids[pair] = positives.flatten().field("positive_id").to_numpy()
        pair_scores[pair] = positives.flatten().field("positive_score").to_numpy()
        least, most = -(-low * pair_scores // 100), high * pair_scores // 100
        heaps = [Heaps(len(own), size) for _ in range(pair.shape[1])]
        for rows, columns, scores in _products(left, right, range(len(own)), range(len(ids)), piece):
            # Sorted once, the scores serve the windows of all positives: the best of a window lie just below its upper end.
            keys = _keys(scores, own_labels[rows, None] != labels[columns])
            keys.sort(axis=1)
            step = keys.shape[1]
            ends = np.array([np.searchsorted(*row) for row in zip(keys, (most[rows] + 1) * step, strict=True)])
            for k, heap in enumerate(heaps):
                place = ends[:, k, None] - np.arange(1, size + 1)
                best = np.take_along_axis(keys, np.maximum(place, 0), axis=1)
                able = pair[rows, k, None] & (place >= 0) & (best >= least[rows, k, None] * step)
                heap.push(rows, np.where(able, best, _NONE), ids[columns])
        out = [[np.zeros(0, dtype=np.int64)] for _ in range(5)]
        for k, heap in enumerate(heaps):
            row, place = np.nonzero(heap.scores != _NONE)
            for column, values in zip(out, (own[row], pair_ids[row, k], pair_scores[row, k], heap.ids[row, place], heap.scores[row, place]), strict=True):
                column.append(values)
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, out), strict=True)))

    return find


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, tile_rows: int = TILE_ROWS, piece: tuple[int, int] = PIECE,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window below the positive.

    `vectors` holds vec_id, label and vector (array<long>). An anchor's positives are its `positives` best rows of
    the same label by inner product. Negatives score from `low` to `high` percent of the positive. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; ties go to the smaller vec_id, and a pair
    without a row in its window has none. Rows with a NULL id, label or vector, or a NULL in the vector, take no
    part. Of rows that share an id, the one with the smallest label, then vector, counts. Shorter vectors end in zeros.
    """
    folder = scratch_dir(vectors.sparkSession, "negatives")
    read = lambda name: vectors.sparkSession.read.parquet(f"{folder}/{name}")
    able = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    own = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")))
    able.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))).groupBy("vec_id", "anchor").agg(own.alias("own")).select(
        F.col("vec_id").cast("long").alias("vec_id"), "anchor", "own.*"
    ).write.parquet(f"{folder}/rows")
    rows = read("rows")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width, tiles, blocks = max(size["width"] or 0, 1), size["rows"] // tile_rows + 1, size["anchors"] // tile_rows + 1

    # Each candidate meets each block of anchors once, and each anchor each tile of candidates.
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    candidates = rows.select("vec_id", "label", "vector", part(tiles).alias("tile"), every(blocks).alias("block"))
    anchors = read("rows").where("anchor").select("vec_id", "label", "vector", part(blocks).alias("block"))
    meet = lambda asked, find, schema: candidates.groupBy("tile", "block").cogroup(
        asked.withColumn("tile", every(tiles)).groupBy("tile", "block")
    ).applyInArrow(find, schema)

    near = meet(anchors, _find_positives(width, piece, positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id")
    near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    ).write.parquet(f"{folder}/positives")
    found = meet(
        anchors.join(read("positives"), "vec_id"), _find_negatives(width, piece, negatives, low, high),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def hard_negatives_report(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth row of `embeddings` (vec_id, embedding, label), on a grid of 1/256."""
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return mine_hard_negatives(embeddings.where(finite).select("vec_id", "label", grid.alias("vector")), F.col("vec_id") % 50 == 0)
