"""Language identification with string kernels.

Two texts are as similar as the sets of byte n-grams (one to three bytes, a blended
spectrum) that occur in them, by the cosine of the presence vectors. Training texts
serve as Nyström landmarks of this kernel, and a ridge regression per language, one
against the rest, is fitted on the landmark features. Texts are scored in batches by
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.arrays import BYTE_CODES, LOWER, row_chunks, text_bytes
from taxlens.llm.sampling import is_held_out, per_class

_BITS = 14
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def _presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows by hashed n-grams: 1 where the n-gram occurs in the row."""
    n = len(offsets) - 1
    seen = np.zeros((n, 1 << _BITS), dtype=np.uint8)
    if not len(data):
        return seen
    base = np.repeat(np.arange(n, dtype=np.int64) << _BITS, np.diff(offsets))
    single = BYTE_CODES[LOWER[data]]
    codes, flat = single, seen.reshape(-1)
    for size in (1, 2, 3):
        if size > 1:
            if len(codes) < 2:
                break
            codes = codes[:-1] * _FACTOR + single[size - 1 :]
        at = base[: len(codes)] + (codes * _FACTOR >> np.uint64(64 - _BITS)).astype(np.int64)
        same = base[: len(codes)] == base[size - 1 :]
        flat[at if size == 1 else at[same]] = 1
    return seen


def _batches(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = text_bytes(batch["text"])
    for first, chunk, bounds in row_chunks(data, offsets, most_rows=512):
        yield first, _presence(chunk, bounds)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, seen in _batches(batch):
            packed = [row.tobytes() for row in np.packbits(seen, axis=1)]
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(first, len(seen)), pa.array(packed, pa.binary())], ["lang", "seen"])


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.outer(np.maximum(left.sum(axis=1), 1), np.maximum(right.sum(axis=1), 1)))
    return left @ right.T / norms


class LanguageModel:
    """Landmark presence vectors and the weight of each landmark for each language."""

    def __init__(self, labels: list[str], seen: np.ndarray, landmarks: int = 128, ridge: float = 0.1):
        self.languages = sorted(set(labels))
        if not self.languages:
            return
        seen = seen.astype(np.float32)
        # Every language gives landmarks in turn.
        turn = np.zeros(len(labels))
        for language in self.languages:
            own = np.flatnonzero(np.array(labels) == language)
            turn[own] = np.arange(len(own))
        chosen = np.argsort(turn, kind="stable")[:landmarks]
        self.columns = np.flatnonzero(seen[chosen].any(axis=0))
        self.landmarks = seen[chosen][:, self.columns]
        self.sizes = seen[chosen].sum(axis=1)
        values, vectors = np.linalg.eigh(_cosines(self.landmarks, self.landmarks).astype(np.float64))
        keep = values > 1e-6 * values.max(initial=0)
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        features = self._kernel(seen) @ whiten
        targets = np.where(np.array(labels)[:, None] == np.array(self.languages), 1.0, -1.0)
        centre = targets.mean(axis=0)
        # Rows count so that every language has the same weight.
        weight = 1 / np.array([labels.count(x) for x in self.languages])[[self.languages.index(x) for x in labels]]
        inner = (features * weight[:, None]).T
        solved = np.linalg.solve(inner @ features + ridge / 100 * np.eye(features.shape[1]), inner @ (targets - centre))
        self.weights, self.centre = (whiten @ solved).astype(np.float32), centre

    def _kernel(self, seen: np.ndarray) -> np.ndarray:
        sizes = np.maximum(seen.sum(axis=1, dtype=np.float32), 1)
        return seen[:, self.columns].astype(np.float32) @ self.landmarks.T / np.sqrt(np.outer(sizes, self.sizes))

    def predict(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the language of each row, and its share of the softmax over all."""
        scores = 4 * (self._kernel(seen) @ self.weights + self.centre)
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores.argmax(axis=1), shares.max(axis=1) / shares.sum(axis=1)


def train(labelled: DataFrame, most: int = 500) -> LanguageModel:
    """Fit on at most `most` texts of each language of `labelled` (doc_id, text, lang); NULL texts and languages are left out."""
    able = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = per_class(able.select("doc_id", "lang"), "lang", most)
    rows = able.select("doc_id", "text", "lang").join(chosen.distinct(), ["doc_id", "lang"], "left_semi")
    packed = rows.select("text", "lang").mapInArrow(_pack, "lang string, seen binary").collect()
    if not packed:
        return LanguageModel([], np.zeros((0, 1)))
    packed.sort(key=lambda r: (r.lang, bytes(r.seen)))
    seen = np.array([np.frombuffer(r.seen, dtype=np.uint8) for r in packed], dtype=np.uint8)
    return LanguageModel([r.lang for r in packed], np.unpackbits(seen, axis=1))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row of `docs` (doc_id, text).

    A text that is NULL or has no letter, or any text if the model has seen no
    language, is `und` with score 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, seen in _batches(batch):
                own = batch.slice(first, len(seen))
                if model.languages:
                    at, share = model.predict(seen)
                    names = np.array(model.languages, dtype=object)[at]
                else:
                    names, share = np.full(len(seen), UNKNOWN, dtype=object), np.zeros(len(seen))
                lettered = own["lettered"].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [own["doc_id"], pa.array(np.where(lettered, names, UNKNOWN), pa.string()), pa.array(np.where(lettered, share, 0.0), pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(score, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen the held-out ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
