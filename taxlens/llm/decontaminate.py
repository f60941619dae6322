"""Benchmark texts that leaked into a corpus, verbatim or reworded.

Each item is searched by cosine in a latent space of the corpus's passages (`latent`), among
passages about as long as itself. What lies close is then read word by word: an item has leaked if
the longest common subsequence with a stretch of a document covers most of it, or a good part of it
together with its answer, the last words of the item, or a good part of it where the latent space
finds a passage alike, as it does for paraphrases.

Very short items have no clear place in that space. So stretches with some of an item's rarest
words, or with its answer, are read as well: one with most of an item has the former, one with the
answer has it in a row, and none that meets the first two rules is passed over, however short the
item or long the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.arrays import NO_WORD, text_bytes, word_codes
from taxlens.llm.latent import PassageSearch, latent_space, worded_chunks

_LENGTHS = 3  # a stretch is so many times as long as the item; the next begins one length on
_AT_ONCE = 1 << 20


def common_words(item: list[int], text: list[int]) -> int:
    """The length of the longest common subsequence, a bit per word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    free = full = (1 << len(item)) - 1
    for word in text:
        if hit := free & places.get(word, 0):
            free = (free + hit | free - hit) & full
    return len(item) - free.bit_count()


class _Items:
    """Benchmark items, none without words, and the stretches of texts that may hold one."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, most: float, answer_words: int):
        self.lengths = np.diff(bounds)
        self.vocabulary, self.numbers = np.unique(words, return_inverse=True)
        self.item = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.rank = np.arange(len(words)) - bounds[self.item]
        # A leak lacks `lengths - enough` words at most, so it has `needed` of the `rarest`.
        enough = np.maximum(np.ceil(most * self.lengths - 1e-9).astype(np.int64), 1)
        self.needed = np.maximum(enough // 3, 1)
        self.rarest = self.lengths - enough + self.needed
        self.answers = np.full((len(self.lengths), answer_words), -1)
        for k, end in enumerate(bounds[1:]):
            answer = self.numbers[max(bounds[k], end - answer_words) : end]
            self.answers[k, : len(answer)] = answer

    def stretches(self, words: np.ndarray, of_row: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, row and first word of each stretch that may hold the item."""
        row = np.repeat(np.arange(len(of_row) - 1), np.diff(of_row))
        number = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        number[self.vocabulary[number] != words] = -1
        known = np.flatnonzero(number >= 0)
        by_number = known[np.argsort(number[known], kind="stable")]
        counts = np.bincount(number[known], minlength=len(self.vocabulary))
        begins = np.cumsum(counts) - counts

        def places(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Where the text has each of the words, and which of them it is."""
            times = counts[numbers]
            which = np.repeat(np.arange(len(numbers)), times)
            return by_number[np.arange(len(which)) + np.repeat(begins[numbers] - np.cumsum(times) + times, times)], which

        def around(at: np.ndarray, item: np.ndarray) -> np.ndarray:
            """A key for each stretch of the item's that has the place: the item, and the stretch's number counted from the row's first word."""
            nth, start = (at - of_row[row[at]]) // self.lengths[item], of_row[row[at]]
            return np.concatenate([(item * len(words) + start + nth - back)[nth >= back] for back in range(_LENGTHS)])

        # Rarity is that in these texts; any order of an item's words would find the same leaks.
        order = np.lexsort((self.numbers, counts[self.numbers], self.item))
        rare = self.rank < self.rarest[self.item]
        item, sought = self.item[rare], self.numbers[order][rare]
        once = np.append(True, (item[1:] != item[:-1]) | (sought[1:] != sought[:-1]))
        item, sought = item[once], sought[once]
        found = []
        total = np.cumsum(counts[sought])
        cuts = np.searchsorted(total, np.arange(0, total[-1], _AT_ONCE), side="right")
        cuts = np.unique(np.searchsorted(item, item[cuts]))
        for low, high in pairwise([*cuts, len(item)]):
            at, which = places(sought[low:high])
            keys, times = np.unique(around(at, item[low:high][which]), return_counts=True)
            found.append(keys[times >= self.needed[keys // len(words)]])

        # Answers are looked up by their rarest word.
        offset = np.where(self.answers < 0, len(words) + 1, counts[self.answers]).argmin(axis=1)
        at, item = places(self.answers[np.arange(len(offset)), offset])
        first = at - offset[item]
        held = (first >= of_row[row[at]]) & (first + np.minimum(self.lengths[item], self.answers.shape[1]) <= of_row[row[at] + 1])
        first, item = first[held], item[held]
        for k, word in enumerate(self.answers.T):
            same = (word[item] < 0) | (number[np.minimum(first + k, len(words) - 1)] == word[item])
            first, item = first[same], item[same]
        found.append(around(first, item))

        for key in np.unique(np.concatenate(found)).tolist():
            i, place = divmod(key, len(words))
            start = int(of_row[row[place]])
            yield i, int(row[place]), start + (place - start) * int(self.lengths[i])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    most: float = 0.75,
    part: float = 0.5,
    answer_words: int = 5,
    cosine: float = 0.35,
    fewest: int = 10,
    items_at_once: int = 5000,
) -> DataFrame:
    """The leaks of `benchmark` (item_id, text) in `docs` (doc_id, text): doc_id, item_id, `shared`, `alike` (0 to 1) and `answered`.

    `shared` is the part of the item's words that a stretch of the document has in the same order;
    a stretch is three times as long as the item, and the next begins one length further on. `alike` is
    the closest passage's cosine in the latent space, 0 if none reaches `cosine`.
    A leak shares `most` of the words, or `part` of them and the item's last `answer_words` words in a row, or
    `part` of them, `fewest` at least, where a passage is at `cosine` or closer. Case and punctuation do not count. NULL, empty or
    wordless texts leak nothing. An item's equal texts count alike.
    The benchmark is searched in portions of `items_at_once`, whatever its size.
    """
    space = latent_space(docs.select("text").unionByName(benchmark.select("text")))
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").distinct()
    portions = max(1, -(-items.count() // items_at_once))
    found = None
    for portion in range(portions):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == portion).orderBy("item_id", "text").collect()
        leaks = docs.select("doc_id", "text").mapInArrow(
            _search([r["item_id"] for r in own], [r["text"] for r in own], most, part, answer_words, space, cosine, fewest),
            "doc_id long, item_id long, shared double, alike double, answered boolean",
        )
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _search(
    ids: list[int], texts: list[str], most: float, part: float, answer_words: int, space: np.ndarray | None = None, cosine: float = 1.0, fewest: int = 1
):
    """The search of a portion of the benchmark; without a latent space, only by rare words and answers."""
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    words, bounds = word_codes(data, offsets, NO_WORD)
    worded = np.flatnonzero(np.diff(bounds))
    ids, bounds = [ids[k] for k in worded], np.append(bounds[worded], len(words))
    item_words = [words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    items = _Items(words, bounds, most, answer_words)
    latent = None if space is None else PassageSearch(space, words, bounds)

    def stretches(words: np.ndarray, of_row: np.ndarray) -> dict[tuple[int, int, int], float]:
        """Item, row and first word of each stretch to read, and how alike its passages are."""
        found: dict[tuple[int, int, int], float] = {}
        for item, row, middle, alike in latent.near(words, of_row, cosine) if latent else ():
            # The passage lies in the middle third, or in the first stretch of the row.
            nth = np.maximum((middle - of_row[row]) // items.lengths[item] - 1, 0)
            begin = of_row[row] + nth * items.lengths[item]
            for *key, value in zip(item.tolist(), row.tolist(), begin.tolist(), alike.tolist(), strict=True):
                found[tuple(key)] = max(found.get(tuple(key), 0.0), min(value, 1.0))
        for i, row, begin in items.stretches(words, of_row):
            found.setdefault((i, row, begin), 0.0)
        return found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, words, of_row in worded_chunks(batches) if ids else ():
            leaks: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for (i, row, begin), alike in stretches(words, of_row).items():
                target = item_words[i]
                text = words[begin : min(begin + _LENGTHS * len(target), of_row[row + 1])].tolist()
                common = common_words(target, text)
                shared = common / len(target)
                if shared < part:
                    continue
                tail = target[-answer_words:]
                answered = any(text[j : j + len(tail)] == tail for j in range(len(text) - len(tail) + 1) if text[j] == tail[0])
                if shared >= most or answered or alike and common >= fewest:
                    before = leaks.get((row, i), (0.0, 0.0, False))
                    leaks[row, i] = (max(before[0], shared), max(before[1], alike), before[2] or answered)
            keys = sorted(leaks)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array([first + row for row, _ in keys], pa.int64())),
                    pa.array([ids[i] for _, i in keys], pa.int64()),
                    pa.array([leaks[k][0] for k in keys], pa.float64()),
                    pa.array([leaks[k][1] for k in keys], pa.float64()),
                    pa.array([leaks[k][2] for k in keys], pa.bool_()),
                ],
                ["doc_id", "item_id", "shared", "alike", "answered"],
            )

    return search


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` into which no item of `benchmark` has leaked."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def decontamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
