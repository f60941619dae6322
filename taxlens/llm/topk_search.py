"""Exact top-k search by inner product, as a Voronoi join.

A few pivots cut the space into cells, and rings of distance to the pivot cut each cell
into groups. A summary of each group (its size, and the greatest distance of a member to
the pivot) bounds the score of any query with any member from both sides: a query's
k best are at least as good as what the nearest groups guarantee, and a group whose best
possible score is lower is never visited. Queries are sent only to the groups that remain,
each group is solved where it lies, and the local results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxlens.llm.blocks import prepare

#: Vectors that one task compares with its queries at a time.
_GROUP_ROWS = 20_000
_SMALL = 1e-6  # relative slack of all bounds, far above rounding


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing places are 0."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(rows.offsets.to_numpy())
    values = rows.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), width), dtype=np.int64)
    if len(values):
        own = np.repeat(np.arange(len(rows)), lengths)
        out[own, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; through floating point, which is faster, where that is exact."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _assign(pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
            squares = (own**2).sum(axis=1)[:, None] - 2 * own @ pivots.T + (pivots**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            distance = np.sqrt(((own - pivots[cell]) ** 2).sum(axis=1))
            ring = np.floor(2 * np.log2(distance + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cell, pa.int32()), pa.array(ring, pa.int32()), pa.array(distance)],
                ["vec_id", "vector", "cell", "ring", "distance"],
            )

    return assign


def _route(pivots: np.ndarray, groups: list, k: int):
    cells, rings = np.array([g["cell"] for g in groups]), np.array([g["ring"] for g in groups])
    sizes, radius = np.array([g["members"] for g in groups]), np.array([g["radius"] for g in groups])
    slices = sizes // _GROUP_ROWS + 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["vector"], pivots.shape[1]).astype(np.float64)
            centre = (own @ pivots.T)[:, cells]
            reach = np.sqrt((own**2).sum(axis=1))[:, None] * radius
            slack = _SMALL * (np.abs(centre) + reach + 1)
            low, high = centre - reach - slack, centre + reach + slack
            order = np.argsort(-low, axis=1)
            # One more than k, as the query itself may be among them.
            enough = np.minimum((np.cumsum(sizes[order], axis=1) < k + 1).sum(axis=1), len(groups) - 1)
            bound = np.take_along_axis(low, order, axis=1)[np.arange(len(own)), enough]
            bound[sizes.sum() < k + 1] = -np.inf
            query, group = np.nonzero(high >= bound[:, None])
            copies = slices[group]
            part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            query, group = np.repeat(query, copies), np.repeat(group, copies)
            for at in range(0, len(query), 20_000):
                q, g = query[at : at + 20_000], group[at : at + 20_000]
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(q)), batch["vector"].take(pa.array(q)), pa.array(cells[g], pa.int32()), pa.array(rings[g], pa.int32()), pa.array(part[at : at + 20_000], pa.int32())],
                    ["query_id", "vector", "cell", "ring", "part"],
                )

    return route


def _solve(width: int, k: int):
    def solve(data: pa.Table, queries: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(data) and len(queries):
            members, ids = _matrix(data["vector"], width), data["vec_id"].to_numpy()
            # A repeated row counts once. Ascending ids, so that ties go to the smaller one.
            both = np.unique(np.column_stack([ids, members]), axis=0)
            ids, members = both[:, 0], both[:, 1:]
            asked, asker = _matrix(queries["vector"], width), queries["query_id"].to_numpy()
            for at in range(0, len(asked), 256):
                scores = _products(asked[at : at + 256], members)
                for query, row in zip(asker[at : at + 256], scores, strict=True):
                    other = np.flatnonzero(ids != query)
                    if len(other) > k:
                        worst = np.partition(row[other], len(other) - k)[len(other) - k]
                        other = other[row[other] >= worst]
                    other = other[np.argsort(-row[other], kind="stable")][:k]
                    found[0].append(np.full(len(other), query))
                    found[1].append(ids[other])
                    found[2].append(row[other])
        columns = [np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in found]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return solve


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int | None = None) -> DataFrame:
    """The k highest inner products of each query with all other rows of `vectors` (vec_id, vector array<long>).

    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id, and a query
    with fewer partners has fewer rows. Shorter vectors count as ending in zeros. Exact repeats of a
    row count once. Rows with a NULL id or vector, or a NULL in it, take no part. `pivots` defaults to
    one for every 20,000 rows and 8 more, 256 at most.
    """
    prepare(vectors)
    able = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").select("vec_id", "vector")
    size = able.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    chosen = able.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots or min(256, 8 + size["rows"] // 20_000)).collect()
    centres = np.zeros((max(len(chosen), 1), width))
    for row, centre in zip(chosen, centres, strict=False):
        centre[: len(row["vector"])] = row["vector"]
    placed = able.mapInArrow(_assign(centres), "vec_id long, vector array<long>, cell int, ring int, distance double")
    groups = placed.groupBy("cell", "ring").agg(F.count("*").alias("members"), F.max("distance").alias("radius")).collect()
    result = "query_id long, vec_id long, score long"
    if not groups:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    slices = F.lit(0)
    for g in groups:
        if g["members"] >= _GROUP_ROWS:
            slices = F.when((F.col("cell") == g["cell"]) & (F.col("ring") == g["ring"]), g["members"] // _GROUP_ROWS).otherwise(slices)
    data = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), slices + 1).cast("int")).select("vec_id", "vector", "cell", "ring", "part")
    queries = able.where(is_query).distinct().mapInArrow(_route(centres, groups, k), "query_id long, vector array<long>, cell int, ring int, part int")
    at = ("cell", "ring", "part")
    local = data.groupBy(*at).cogroup(queries.groupBy(*at)).applyInArrow(_solve(width, k), result)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def topk_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, on a grid of 1/64."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_k(rows.where(finite).select("vec_id", grid.alias("vector")), F.col("vec_id") % 20 == 0)
