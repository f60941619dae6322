"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two documents link when their sets of 5-word shingles have a similarity of at least
75 %. The join finds every such link between different sets:

1. Shingles are put in order of how many documents hold them, rarest first. Similar sets
   share a shingle among the first quarter of each (and two among one more), so a shingle
   held by one document only, as most are, never has to leave its task.
2. Sets that share a shingle are compared with the smallest document id that holds it first, not
   with each other, then with other holders. Most copies meet in one group by this, and a
   shingle whose holders are all in one group has done its work.
3. What is left is joined with regard to size. Small ("light") sets post every two-element subset of
   their remaining shingles, a key that few unrelated sets share. Large ("heavy") sets would have
   too many subsets, so they post single shingles, whose inverted lists are scanned. The
   boundary between the two is where the summed cost of both is least.
4. Each set carries a sketch: a bit per hash value, flipped by each shingle that falls on it. Two
   sketches never differ in more bits than the sets differ in shingles, so the join passes on only
   pairs that can still be similar, and loses none.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.arrays import mix, row_chunks, shingle_codes, text_bytes, word_codes
from taxlens.llm.blocks import count_blocks, key_ranges, low_digits, prepare, unpack
from taxlens.llm.components import merge_join, partial_groups, whole_groups
from taxlens.session import freed_shuffles

#: To store and shuffle one posting costs as much as reading so many entries of an inverted list.
_POSTING = 100

#: How often another holder of a shingle is compared with the rest before all pairs that are left.
_TURNS = 1

#: Bits of a sketch, a power of two.
_SKETCH = 2048

_ROW = np.uint64(48)  # a row's number above 48 bits of a shingle


def _sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles (48 bits, at the top of 64) of each text, ascending by row and shingle; where each row begins."""
    data, offsets = text_bytes(texts)
    codes, counts = [], []
    for _, chunk, bounds in row_chunks(data, offsets):
        shingles, rows = shingle_codes(*word_codes(chunk, bounds), size)
        both = np.sort((rows.astype(np.uint64) << _ROW) | (shingles >> np.uint64(16)))
        both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
        codes.append(both << np.uint64(16))
        counts.append(np.bincount((both >> _ROW).astype(np.int64), minlength=len(bounds) - 1))
    if not codes:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    return np.concatenate(codes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _ask(size: int, buckets: int):
    def ask(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(_sets(table["text"], size)[0], return_counts=True)
        held = np.minimum(counts, 255).astype(np.uint8)
        parts = [(b, low_digits(keys[s], buckets).tobytes(), held[s].tobytes()) for b, s in key_ranges(keys, buckets)]
        block = table["block"][0].as_py()
        return pa.table({
            "bucket": pa.array([p[0] for p in parts], pa.int32()),
            "block": pa.array([block] * len(parts), pa.int32()),
            "keys": pa.array([p[1] for p in parts], pa.binary()),
            "held": pa.array([p[2] for p in parts], pa.binary()),
        })

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """The binary logarithm of the number of documents that hold each key; 0 for one document."""
    keys, held = unpack(table["keys"], np.uint32), unpack(table["held"], np.uint8)
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, weights=np.concatenate(held))
    rarity = np.ceil(np.log2(total)).astype(np.uint8)[which]
    answers = np.split(rarity, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": table["block"], "bucket": table["bucket"], "rarity": pa.array([a.tobytes() for a in answers], pa.binary())})


def _lists(values: np.ndarray, counts: np.ndarray, keep: np.ndarray) -> pa.Array:
    """`values` cut into a list per row; NULL where not `keep` (whose values are absent)."""
    offsets = np.concatenate([[0], np.cumsum(np.where(keep, counts, 0))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)), mask=pa.array(~keep))


def _sketches(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per set (of `counts` codes each) the parity of the number of codes on each bit, as 64-bit words."""
    bits = (mix(codes) >> np.uint64(65 - _SKETCH.bit_length())).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    words = [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(counts), 512):
        some = counts[at : at + 512]
        place = np.repeat(np.arange(len(some)) * _SKETCH, some) + bits[bounds[at] : bounds[at + len(some)]]
        flips = np.bincount(place, minlength=len(some) * _SKETCH)
        words.append(np.packbits((flips & 1).astype(np.uint8)).view(np.int64))
    return np.concatenate(words)


def _describe(size: int, percent: int):
    def describe(docs: pa.Table, answers: pa.Table) -> pa.Table:
        codes, bounds = _sets(docs["text"], size)
        counts = np.diff(bounds)
        rows = np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(answers["bucket"].to_numpy())
        parts = unpack(answers["rarity"], np.uint8)
        rarity = np.concatenate([parts[i] for i in order]) if len(order) else np.zeros(0, dtype=np.uint8)
        if len(codes):
            rarity = rarity[np.unique(codes, return_inverse=True)[1]]
        # Rarest first: of equal rarity by code, which _sets has put in order.
        ranked = np.lexsort((rarity, rows))
        place = np.arange(len(codes)) - bounds[rows]
        overlap = -(-counts * percent // 100)  # the fewest shingles shared with any similar set
        first = (place <= (counts - overlap)[rows]) & (rarity[ranked] > 0)
        second = (place <= (counts - overlap + 1)[rows]) & (rarity[ranked] > 0)
        n_first = np.bincount(rows[first], minlength=len(counts))
        n_second = np.bincount(rows[second], minlength=len(counts))
        live = n_first > 0
        second &= live[rows]
        summed = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(mix(codes), out=summed[1:])
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_shingles": pa.array(counts, pa.int64()),
            "print": pa.array((summed[bounds[1:]] - summed[bounds[:-1]]).view(np.int64)),
            "codes": _lists(codes[live[rows]], counts, live),
            "keys": _lists(codes[ranked][second], n_second, live),
            "n_first": pa.array(n_first, pa.int32()),
            "sketch": _lists(_sketches(codes[live[rows]], counts[live]), np.full(len(counts), _SKETCH // 64), live),
        })

    return describe


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its number of shingles and, if a similar set may exist, its shingles and its first ones by rarity."""
    buckets = count_blocks(docs)
    blocks = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(buckets)).cast("int").alias("block"))
    asked = blocks.groupBy("block").applyInArrow(_ask(size, buckets), "bucket int, block int, keys binary, held binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "block int, bucket int, rarity binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _describe(size, percent),
        "doc_id long, n_shingles long, print long, codes array<long>, keys array<long>, n_first int, sketch array<long>",
    )


def _main_groups(postings: DataFrame, *keys: str) -> DataFrame:
    """Per key with holders in several groups: the group with the most of them (`main`) and the number of holders `outside` it."""
    sizes = postings.groupBy(*keys, "label").agg(F.count("*").alias("size"))
    return sizes.groupBy(*keys).agg(
        F.max_by("label", F.struct("size", "label")).alias("main"), (F.sum("size") - F.max("size")).alias("outside")
    ).where("outside > 0")


def _boundary(left: DataFrame) -> int:
    """The largest size of a light set: up to it subsets cost less in sum than scans of inverted lists.

    A scan meets the holders outside the main group of a list; those inside it are not compared with each other.
    """
    lists = _main_groups(left, "key")
    # Sizes count in classes of an eighth of a power of two.
    scans = merge_join(left, lists, "key").groupBy("doc_id", F.floor(F.log2("n") * 8).alias("class")).agg(F.count("*").alias("m"), F.sum("outside").alias("scan"))
    costs = scans.groupBy("class").agg(
        F.sum(_POSTING * F.col("m") * (F.col("m") - 1) / 2).alias("light"), F.sum(_POSTING * F.col("m") + F.col("scan")).alias("heavy")
    ).orderBy("class").collect()
    gain = np.cumsum([0.0, *(r["heavy"] - r["light"] for r in costs)])
    best = int(gain.argmax())
    return int(np.ceil(2 ** ((costs[best - 1]["class"] + 1) / 8))) - 1 if best else 0


def _postings(left: DataFrame, percent: int) -> DataFrame:
    """(key, listed, doc_id, n, label, heavy): the subsets of light sets, and single shingles of heavy sets and of those near the boundary."""
    boundary = _boundary(left)
    n = F.col("n")
    light = left.where(n <= boundary).groupBy("doc_id", "n", "label").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    subsets = light.select("doc_id", "n", "label", "keys", F.posexplode("keys").alias("at", "one")).select(
        F.lit(False).alias("listed"), "doc_id", "n", "label", F.lit(False).alias("heavy"), "one",
        F.explode(F.slice("keys", F.col("at") + 2, F.size("keys"))).alias("other"),
    ).select(F.xxhash64("one", "other").alias("key"), "listed", "doc_id", "n", "label", "heavy")
    singles = left.where("lead").where(n * 100 >= percent * (boundary + 1))
    return subsets.unionByName(singles.select("key", F.lit(True).alias("listed"), "doc_id", "n", "label", (n > boundary).alias("heavy")))


def _may_be_similar(n: str, m: str, a: str, b: str, percent: int) -> Column:
    """Whether sets of `n` and `m` shingles with sketches `a` and `b` can have the similarity asked for."""
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
    both = F.col(n) + F.col(m)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & ((both - differing) * (100 + percent) >= both * 2 * percent)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (u, v) of `pairs` whose sets are similar enough; sketches first, as they are much shorter than sets."""
    brief = sets.select("doc_id", F.col("n_shingles").alias("n"), "sketch")
    likely = (
        merge_join(merge_join(pairs, brief.toDF("u", "n", "a"), "u"), brief.toDF("v", "m", "b"), "v")
        .where(_may_be_similar("n", "m", "a", "b", percent)).select("u", "v")
    )
    own = sets.select("doc_id", "codes")
    both = merge_join(merge_join(likely, own.toDF("u", "a"), "u"), own.toDF("v", "b"), "v")
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(shared * 100 >= percent * (F.size("a") + F.size("b") - shared)).select("u", "v")


def _pairs_left(left: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (u, v) of different groups that share a key and by their sketches can be similar."""
    postings = _postings(left, percent)
    main = _main_groups(postings, "key", "listed").drop("outside")
    sketched = merge_join(merge_join(postings, main, ["key", "listed"]), sets.select("doc_id", "sketch"), "doc_id")
    one = sketched.where("label <> main").select("key", "listed", "main", F.col("doc_id").alias("u"), "n", F.col("label").alias("own"), "heavy", F.col("sketch").alias("a"))
    other = sketched.select("key", "listed", F.col("doc_id").alias("v"), F.col("n").alias("m"), "label", F.col("heavy").alias("also"), F.col("sketch").alias("b"))
    met = merge_join(one, other, ["key", "listed"]).where("own <> label AND (label = main OR u < v) AND (NOT listed OR heavy OR also)")
    return met.where(_may_be_similar("n", "m", "a", "b", percent)).select("u", "v").distinct()


def _union(links: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, links)


def _groups(described: DataFrame, percent: int) -> DataFrame:
    """doc_id and label, the smallest doc_id reachable, of all documents with links."""
    able = described.where(F.col("keys").isNotNull() & F.col("doc_id").isNotNull())
    # Equal sets: the smallest id stands for all of them.
    first = able.groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = merge_join(able.select("doc_id", "print", "n_shingles"), first, ["print", "n_shingles"])
    same = copies.where("doc_id <> first").select(F.col("doc_id").alias("u"), F.col("first").alias("v"))
    sets = merge_join(able, first, ["print", "n_shingles"]).where("doc_id = first").drop("first").checkpoint()
    shingles = sets.select("doc_id", F.col("n_shingles").alias("n"), "n_first", F.posexplode("keys").alias("at", "key")).select(
        "key", "doc_id", "n", (F.col("at") < F.col("n_first")).alias("lead")
    )
    hubs = shingles.where("lead").groupBy("key").agg(F.min("doc_id").alias("u"), F.max("doc_id").alias("last")).where("u < last").select("key", "u")
    stars = merge_join(shingles.where("lead"), hubs, "key").where("doc_id > u").select("u", F.col("doc_id").alias("v")).distinct()
    links = [_similar(stars, sets, percent).checkpoint()]
    left = shingles
    for turn in range(_TURNS + 1):
        # Shingles whose holders the comparisons so far left in different groups.
        groups = partial_groups(_union(links)).select(F.col("node").alias("doc_id"), F.col("label").alias("group"))
        grouped = merge_join(left.drop("label"), groups, "doc_id", "left").withColumn("label", F.coalesce("group", "doc_id")).drop("group")
        mixed = grouped.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
        left = merge_join(grouped, mixed, "key").checkpoint()
        if turn == _TURNS:
            break
        # Another holder of each is compared with the rest.
        hub = F.max_by(F.struct(F.col("doc_id").alias("u"), F.col("label").alias("beside")), F.xxhash64("doc_id", F.lit(turn)))
        hubs = left.groupBy("key").agg(hub.alias("hub")).select("key", "hub.*")
        pairs = merge_join(left, hubs, "key").where("label <> beside").select(F.least("u", "doc_id").alias("u"), F.greatest("u", "doc_id").alias("v"))
        links.append(_similar(pairs.distinct(), sets, percent).checkpoint())
    links.append(_similar(_pairs_left(left, sets, percent), sets, percent))
    return whole_groups(_union([same, *links])).select(F.col("node").alias("doc_id"), "label")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One row per document (doc_id, text): doc_id, n_shingles, component_id.

    `component_id` is the smallest doc_id reachable over links, the document's own included.
    Words are runs of anything but white space, with A-Z as a-z. A text with fewer than `size`
    words has one shingle, the whole; a text without words, or a NULL one, has none and links with
    nothing. Rows that share a doc_id are one document with several texts. Rows without a doc_id
    link with nothing and have no component.
    """
    prepare(docs)
    with freed_shuffles(docs.sparkSession):
        described = shingle_sets(docs, size, percent).checkpoint()
        groups = _groups(described, percent)
    return merge_join(described.select("doc_id", "n_shingles"), groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")
    )


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
