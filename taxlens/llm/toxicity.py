"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams (three to five bytes,
word boundaries included), so misspelt and inflected forms of a known word stay close
to it. Text is read in windows of a few words; a window is the mean of its words and
goes through a linear softmax. The most toxic window decides for the text, so a long
text does not hide a short insult. Vectors and softmax are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from taxlens.llm.arrays import BYTE_CODES, LOWER, NO_WORD, row_chunks, text_bytes
from taxlens.llm.sampling import is_held_out, per_class

_BITS = 17
_SIZES = (3, 4, 5)
_WINDOW = 12
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLAIN = np.where(NO_WORD, 0x20, LOWER).astype(np.uint8)


class Words:
    """The words of a chunk of texts, the n-grams at each position, and windows of words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        rows = len(offsets) - 1
        # A space before each row and at the end, so that every word has a boundary on both sides.
        text = np.full(len(data) + rows + 1, 0x20, dtype=np.uint8)
        gaps = np.repeat(np.arange(1, rows + 1), np.diff(offsets))
        text[np.arange(len(data)) + gaps] = _PLAIN[data]
        inside = text != 0x20
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2] - 1, edges[1::2] + 1  # boundaries included
        self.of_row = np.searchsorted(self.starts, offsets + np.arange(rows + 1))
        self.grams = {}
        single = BYTE_CODES[text]
        codes = single
        for size in range(2, max(_SIZES) + 1):
            codes = codes[:-1] * _FACTOR + single[size - 1 :] if len(codes) > 1 else codes[:0]
            if size in _SIZES:
                self.grams[size] = (codes * _FACTOR >> np.uint64(64 - _BITS)).astype(np.int32)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word of each window, and the row of each; a row's windows are of equal size, give or take a word."""
        words = np.diff(self.of_row)
        counts = -(-words // _WINDOW)
        rows = np.repeat(np.arange(len(words)), counts)
        k = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        return self.of_row[rows] + k * words[rows] // np.maximum(counts[rows], 1), rows


def _word_values(words: Words, table: np.ndarray) -> np.ndarray:
    """The mean over each word's n-grams of a value per n-gram."""
    total, count = np.zeros(len(words.starts)), np.zeros(len(words.starts))
    for size, grams in words.grams.items():
        summed = np.concatenate([[0.0], np.cumsum(table[grams], dtype=np.float64)])
        n = np.maximum(words.ends - words.starts - size + 1, 0)
        total += summed[np.minimum(words.starts + n, len(grams))] - summed[np.minimum(words.starts, len(grams))]
        count += n
    return total / np.maximum(count, 1)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for `counts[0]` places, then the same for the others."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _sum_rows(to: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of `values` by target row."""
    return np.stack([np.bincount(to, weights=column, minlength=n) for column in values.T], axis=1)


class ToxicityModel:
    """N-gram vectors and softmax weights. As both are linear up to the softmax, scoring needs one value per n-gram."""

    def __init__(self, texts: list[str], labels: list[int], size: int = 4, steps: int = 100, rate: float = 0.1, noise: float = 0.01, seed: int = 7):
        random = np.random.default_rng(seed)
        self.table, self.bias = np.zeros(1 << _BITS), 0.0
        toxic = np.array(labels, dtype=bool)
        if toxic.all() or not toxic.any():
            self.bias = 9.0 if len(toxic) and toxic.all() else -9.0
            return
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        words = Words(data, offsets)
        firsts, rows = words.windows()
        # Distinct words, each with the list of its n-grams.
        lengths = words.ends - words.starts
        summed = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words.grams[3].astype(np.uint64) * words.grams[3].astype(np.uint64) * _FACTOR, dtype=np.uint64)])
        last = np.minimum(words.ends - 2, len(summed) - 1)
        key = (summed[last] - summed[words.starts]) * np.uint64(31) + lengths.astype(np.uint64)
        _, example, which = np.unique(key, return_index=True, return_inverse=True)
        grams, owners = [], []
        for n, codes in words.grams.items():
            count = np.maximum(lengths[example] - n + 1, 0)
            owner = np.repeat(np.arange(len(example), dtype=np.int32), count)
            grams.append(codes[_spread(words.starts[example], count)])
            owners.append(owner)
        grams, owners = np.concatenate(grams), np.concatenate(owners)
        by_word = np.argsort(owners, kind="stable")
        grams = grams[by_word]
        used = np.flatnonzero(np.bincount(grams, minlength=1 << _BITS))
        place = np.zeros(1 << _BITS, dtype=np.int32)
        place[used] = np.arange(len(used))
        gram, counts = place[grams], np.bincount(owners, minlength=len(example))
        share = np.repeat((1 / counts).astype(np.float32), counts)
        # The rest is as long as the text or longer, and no longer needed.
        del words, data, summed, key, codes, grams, owners, by_word, owner
        begins = np.cumsum(counts) - counts
        sizes = np.diff(np.concatenate([firsts, [len(which)]]))
        row_cuts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        present = rows[row_cuts]
        weight = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))[present] / len(present)

        vectors, softmax, bias = random.normal(0, noise, (len(used), size)), random.normal(0, 0.5, (size, 2)), np.zeros(2)
        moments = [[np.zeros_like(x), 0.0] for x in (vectors, softmax, bias)]
        for step in range(1, steps + 1):
            values = (vectors @ (softmax[:, 1] - softmax[:, 0]))[gram] * share
            margin = np.add.reduceat(np.add.reduceat(values, begins)[which], firsts) / sizes
            # The window with the greatest margin stands for its row. At first the margins say little, so any window may.
            blur = random.normal(0, 3 * max(0.0, 1 - 2 * step / steps), len(margin))
            best = np.lexsort((-margin - blur, rows))[row_cuts]
            # Only the words of these windows, and their n-grams, take part in the step.
            word, at = np.unique(which[_spread(firsts[best], sizes[best])], return_inverse=True)
            places = _spread(begins[word], counts[word])
            owner = np.repeat(np.arange(len(word)), counts[word])
            word_vectors = _sum_rows(owner, vectors[gram[places]] * share[places, None], len(word))
            window = np.repeat(np.arange(len(best)), sizes[best])
            window_vectors = _sum_rows(window, word_vectors[at], len(best)) / sizes[best, None]
            logits = window_vectors @ softmax + bias
            chance = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -30, 30)))
            slope = (chance - toxic[present]) * weight
            outer = np.stack([-slope, slope], axis=1)
            d_words = _sum_rows(at, (outer @ softmax.T / sizes[best, None])[window], len(word))
            d_vectors = _sum_rows(gram[places], d_words[owner] * share[places, None], len(used))
            slopes = (d_vectors, window_vectors.T @ outer, outer.sum(axis=0))
            for value, slope, moment, scale in zip((vectors, softmax, bias), slopes, moments, (1.0, 0.1, 0.1), strict=True):
                # One scale for all n-grams, so frequent evidence is learnt before what occurs once.
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.9 * moment[1] + 0.1 * float((slope * slope).mean())
                value -= rate * scale * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.9**step)) + 1e-12)
        self.table[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
        self.bias = float(bias[1] - bias[0])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row is toxic."""
        margin = np.full(len(offsets) - 1, self.bias)
        words = Words(data, offsets)
        if len(words.starts):
            values = _word_values(words, self.table)
            firsts, rows = words.windows()
            means = np.add.reduceat(values, firsts) / np.diff(np.concatenate([firsts, [len(values)]]))
            cuts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            margin[rows[cuts]] += np.maximum.reduceat(means, cuts)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, most: int = 1500, most_bytes: int = 6_000) -> ToxicityModel:
    """Fit on at most `most` texts of each value of `labels.toxic` (0 or 1), of `most_bytes` bytes or fewer each."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").alias("_toxic")).distinct()
    short = docs.where(F.octet_length("text") <= most_bytes)
    chosen = per_class(short.select("doc_id").join(known, "doc_id"), "_toxic", most).distinct()
    rows = short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_toxic")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sorted((x, t) for b in batches for t, x in zip(b["text"].to_pylist(), b["_toxic"].to_pylist(), strict=True))
        made = ToxicityModel([t for _, t in known], [x for x, _ in known])
        yield pa.RecordBatch.from_arrays([pa.array([made.table.tobytes()], pa.binary()), pa.array([made.bias])], ["table", "bias"])

    # The sample is bounded, so one task can hold it; only the model comes to the driver.
    fitted = rows.repartition(1).mapInArrow(fit, "table binary, bias double").collect()
    model = ToxicityModel([], [])
    for row in fitted:
        model.table, model.bias = np.frombuffer(row["table"]), row["bias"]
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` (text, any other columns) with `score`; a NULL text counts as empty and gets the model's bias alone."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            scores = [np.zeros(0), *(model.score(chunk, bounds) for _, chunk, bounds in row_chunks(data, offsets))]
            columns = [c for name, c in zip(batch.schema.names, batch.columns, strict=True) if name != "score"]
            names = [name for name in batch.schema.names if name != "score"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(scores))], [*names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of `docs` that score below `threshold`."""
    return score_toxicity(docs, model).where(F.col("score") < threshold).select(*docs.columns)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"))
    model = train(docs.where(~held_out), spark.read.parquet(f"{data_dir}/labels.parquet"))
    # Only the text reaches the model; the text does not come back from it.
    return score_ids(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_ids(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of each row of `docs`, without its text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            scores = [np.zeros(0), *(model.score(chunk, bounds) for _, chunk, bounds in row_chunks(data, offsets))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
