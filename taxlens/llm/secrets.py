"""Secrets in text: known forms, and strings that a tokenizer finds random.

Assignments to names such as `password`, access key ids and long hexadecimal strings are
found by pattern. Other keys show by their token efficiency: a vocabulary made for
language needs many tokens for random characters, so a long string with few characters
per token is suspicious unless it is a known digest or identifier.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What is searched by pattern: the kind, its pattern, the group that must be long enough, and how long.
BASE = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = ("assign", "access", "hex", "random")
# A candidate has a letter; plain numbers are not looked at.
_LEAST = 20
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
# Digests (MD5 to SHA-512, in capitals or with the name of the method) and UUIDs.
_KNOWN = re.compile(
    r"(?:(?:md5|sha1|sha224|sha256|sha384|sha512)[-=_]?)?(?:[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{56}|[0-9A-F]{64}|[0-9A-F]{96}|[0-9A-F]{128})"
    r"|[0-9A-F]{8}-(?:[0-9A-F]{4}-){3}[0-9A-F]{12}",
    re.IGNORECASE,
)
# Names made of words and short numbers, such as report_2024_final-v2.
_IDENTIFIER = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})(?:[/_=+-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8}))*[/_=+-]*")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _outside(start: int, end: int, taken: list[tuple[int, int]], after: int) -> Iterator[tuple[int, int]]:
    """The parts of a span outside the spans `taken`, sorted by start, of which those before number `after` end earlier."""
    while after < len(taken) and taken[after][0] < end:
        if start < taken[after][0]:
            yield start, taken[after][0]
        start = max(start, taken[after][1])
        after += 1
    if start < end:
        yield start, end


def find_secrets(text: str, ranks: bytes, most_chars_per_token: float = 2.0) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in a text, by start, then kind as in KINDS.

    What the patterns leave of a longer string is a candidate of its own, such as the key behind an access key id.
    """
    found = []
    for kind, pattern, group, least in BASE:
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    taken: list[tuple[int, int]] = []
    for start, _, end in sorted(found):
        if taken and start <= taken[-1][1]:
            taken[-1] = taken[-1][0], max(end, taken[-1][1])
        else:
            taken.append((start, end))
    passed = 0
    for m in _CANDIDATE.finditer(text):
        while passed < len(taken) and taken[passed][1] <= m.start():
            passed += 1
        for start, end in _outside(*m.span(), taken, passed):
            if start > m.start():  # separators between the two
                start = end - len(text[start:end].lstrip("+/_=-"))
            part = text[start:end]
            if len(part) < _LEAST or part.isdigit() or _KNOWN.fullmatch(part) or _IDENTIFIER.fullmatch(part):
                continue
            if len(part) <= most_chars_per_token * len(_encoding(ranks).encode_ordinary(part)):
                found.append((start, "random", end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def scan_secrets(docs: DataFrame, vocabulary: str | None = None, most_chars_per_token: float = 2.0) -> DataFrame:
    """doc_id and `secrets` (start, kind, end; code points, end exclusive) of each row of `docs` (doc_id, text).

    `vocabulary` is a tiktoken rank file that this process can read; by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names. A NULL or empty text has no secrets.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(text.as_py() or "", shared.value, most_chars_per_token)]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, secrets array<struct<start: long, kind: string, end: long>>")


def secret_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each known form, a digest of their places, and the places of all secrets."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )
