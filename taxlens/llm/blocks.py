"""Questions about keys of a corpus, asked by blocks of documents.

A corpus has far too many text positions for one row each in a shuffle. So documents
form blocks, each block sends the distinct keys it holds, packed by key range, and
the task of a range answers each block in the order it asked. A key held by any
number of documents costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.session import work_root

#: Bytes of text in a block. Tasks need some ten times this in memory.
BLOCK_BYTES = 8 << 20


def prepare(df: DataFrame) -> None:
    """Make sure that the session has its shared checkpoint folder."""
    work_root(df.sparkSession)


def count_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks needed for the texts of `docs`, as a power of two."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long") + 64)).first()[0] or 0
    return 1 << max(0, (total // block_bytes).bit_length())


def key_ranges(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """(bucket, slice) of the ascending 64-bit keys that begin with each leading digit; `buckets` is a power of two."""
    shift = 64 - (buckets.bit_length() - 1)
    firsts = [b << shift for b in range(buckets)]
    at = [*np.searchsorted(keys, np.array(firsts, dtype=np.uint64)), len(keys)]
    for bucket in range(buckets):
        if at[bucket] < at[bucket + 1]:
            yield bucket, slice(at[bucket], at[bucket + 1])


def low_digits(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The 32 bits of each key after the leading digit that names its bucket."""
    return ((keys << np.uint64(buckets.bit_length() - 1)) >> np.uint64(32)).astype(np.uint32)


def unpack(column, dtype) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=dtype) for x in column]
