"""Arrow batches of documents, cut to a size that a Python worker can hold as words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split into words at once. A longer text stands alone and stays whole.
BYTES_AT_ONCE = 8_000_000
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"


def parts(batches: Iterable[pa.RecordBatch], most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches with about ``most`` bytes in their first column, which holds no nulls."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def raw(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_pylist()
