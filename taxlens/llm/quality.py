"""Quality scores from document statistics and gradient-boosted trees.

A text is described by a few figures: shares of kinds of characters, lengths, and how much of it repeats
itself. Boosted trees over histograms of these figures learn what marks a good text. The trees are kept as flat arrays,
so all texts of a batch walk down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from taxlens.llm.arrays import row_chunks, shingle_codes, text_bytes, word_codes
from taxlens.llm.sampling import per_class

#: Kinds of bytes whose shares count; bytes in none of them are symbols, and those above 127 letters beyond ASCII.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,;:'\"-()", "?", "!")
_SYMBOL, _BEYOND = len(_KINDS), len(_KINDS) + 1
_KIND_OF = np.full(256, _BEYOND)
_KIND_OF[:128] = _SYMBOL
for _kind, _chars in enumerate(_KINDS):
    _KIND_OF[[ord(c) for c in _chars]] = _kind
_LINE_ENDS = np.arange(256) == ord("\n")


def _distinct(codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """How many different codes each of `n` rows has."""
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    return np.bincount(rows[new], minlength=n)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of figures per text; those of an empty text are 0."""
    n, lengths = len(offsets) - 1, np.diff(offsets)
    kinds = len(_KINDS) + 2
    rows = np.repeat(np.arange(n), lengths)
    shares = np.bincount(rows * kinds + _KIND_OF[data], minlength=n * kinds).reshape(n, kinds)
    words, bounds = word_codes(data, offsets)
    counts = np.diff(bounds)
    runs, of_run = shingle_codes(words, bounds, 3)
    lines, line_bounds = word_codes(data, offsets, _LINE_ENDS)
    n_lines = np.diff(line_bounds)
    each = lambda values, total: values / np.maximum(total, 1)
    return np.column_stack([
        each(shares, lengths[:, None]),
        np.log1p(lengths),
        np.log1p(counts),
        each(lengths - shares[:, 3] - shares[:, 4], counts),
        each(shares[:, 5:_BEYOND].sum(axis=1), counts),
        each(_distinct(words, np.repeat(np.arange(n), counts), n), counts),
        each(_distinct(runs, of_run, n), np.bincount(of_run, minlength=n)),
        each(counts, n_lines),
        each(_distinct(lines, np.repeat(np.arange(n), n_lines), n), n_lines),
    ])


class BoostedTrees:
    """Trees of equal depth as flat arrays: node k has the children 2k+1 and 2k+2, and the last level holds values."""

    def __init__(self, features: np.ndarray, cuts: np.ndarray, values: np.ndarray, bias: float):
        self.features, self.cuts, self.values, self.bias = features, cuts, values, bias

    def chance(self, figures: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row has label 1."""
        trees, rows = np.arange(len(self.features)), np.arange(len(figures))[:, None]
        node = np.zeros((len(figures), len(trees)), dtype=np.int64)
        inner = self.features.shape[1]
        while inner and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (figures[rows, self.features[trees, node]] > self.cuts[trees, node])
        margin = self.bias + self.values[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def boost(figures: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> BoostedTrees:
    """Fit trees for 0/1 labels on histograms of `bins` quantiles; a single label (or none) gives no trees."""
    share = float(labels.mean()) if len(labels) else 0.5
    inner, n_figures = 2**depth - 1, figures.shape[1]
    if share in (0.0, 1.0) or not len(labels):
        bias = {0.0: -9.0, 1.0: 9.0}.get(share, 0.0)
        return BoostedTrees(np.zeros((0, inner), dtype=np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), bias)
    cuts = np.quantile(figures, np.arange(1, bins) / bins, axis=0, method="lower").T
    binned = np.column_stack([np.searchsorted(c, x) for c, x in zip(cuts, figures.T, strict=True)])
    cuts = np.column_stack([cuts, np.full(n_figures, np.inf)])
    model = BoostedTrees(np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), np.log(share / (1 - share)))
    margin, rows = np.full(len(labels), model.bias), np.arange(len(labels))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = chance - labels, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            nodes = 2**level
            at = ((node[:, None] * n_figures + np.arange(n_figures)) * bins + binned).ravel()
            left = [
                np.bincount(at, weights=np.repeat(w, n_figures), minlength=nodes * n_figures * bins).reshape(nodes, n_figures, bins).cumsum(axis=2)
                for w in (slope, bend)
            ]
            total = [x[:, :, -1:] for x in left]
            worth = lambda g, h: g * g / (h + ridge)
            gain = worth(*left) + worth(total[0] - left[0], total[1] - left[1]) - worth(*total)
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // bins, best % bins
            model.features[tree, nodes - 1 : 2 * nodes - 1] = feature
            model.cuts[tree, nodes - 1 : 2 * nodes - 1] = cuts[feature, cut]
            node = 2 * node + (binned[rows, feature[node]] > cut[node])
        sums = [np.bincount(node, weights=w, minlength=inner + 1) for w in (slope, bend)]
        model.values[tree] = -rate * sums[0] / (sums[1] + ridge)
        margin += model.values[tree][node]
    return model


def _figures(batch: pa.RecordBatch) -> np.ndarray:
    data, offsets = text_bytes(batch["text"])
    chunks = [statistics(chunk, bounds) for _, chunk, bounds in row_chunks(data, offsets, most_rows=8000)]
    return np.concatenate(chunks) if chunks else statistics(data, offsets)


def train(docs: DataFrame, labels: DataFrame, most: int = 5000) -> BoostedTrees:
    """Fit on whole texts of at most `most` documents of each value of `labels.quality` (0 or 1)."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").alias("_quality")).distinct()
    chosen = per_class(docs.select("doc_id").join(known, "doc_id"), "_quality", most).distinct()
    # The sample is bounded: some 10,000 ids at most.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_quality")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([row.tobytes() for row in _figures(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([packed, batch["_quality"].cast(pa.int32())], ["figures", "quality"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted, so that the model does not depend on the order of arrival.
        known = sorted((f, q) for b in batches for f, q in zip(b["figures"].to_pylist(), b["quality"].to_pylist(), strict=True))
        figures = np.frombuffer(b"".join(f for f, _ in known)).reshape(len(known), -1 if known else 0)
        model = boost(figures, np.array([q for _, q in known], dtype=np.float64))
        arrays = [model.features.tobytes(), model.cuts.tobytes(), model.values.tobytes()]
        yield pa.RecordBatch.from_arrays([*(pa.array([a], pa.binary()) for a in arrays), pa.array([model.bias])], ["features", "cuts", "values", "bias"])

    described = rows.mapInArrow(describe, "figures binary, quality int")
    fitted = described.repartition(1).mapInArrow(fit, "features binary, cuts binary, values binary, bias double").collect()
    model = boost(np.zeros((0, 1)), np.zeros(0))
    for row in fitted:
        inner = model.features.shape[1]
        model = BoostedTrees(
            np.frombuffer(row["features"], dtype=np.int64).reshape(-1, inner), np.frombuffer(row["cuts"]).reshape(-1, inner),
            np.frombuffer(row["values"]).reshape(-1, inner + 1), row["bias"],
        )
    return model


def score_quality(docs: DataFrame, model: BoostedTrees, keep: Sequence[str] | None = None) -> DataFrame:
    """The columns `keep` of `docs` (default: all) with `quality_score`, which replaces a column of that name.

    A NULL text counts as empty. Texts that are not kept do not come back from the Python workers.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c != "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(model.chance(_figures(batch)))], [*names, "quality_score"])

    schema = StructType([*(docs.schema[c] for c in names), StructField("quality_score", DoubleType())])
    return docs.select(*dict.fromkeys([*names, "text"])).mapInArrow(score, schema)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring the classifier: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by a model that has not seen the held-out ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"))
    model = train(docs.where(~held_out), spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = F.col("quality_score")
    return score_quality(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))
