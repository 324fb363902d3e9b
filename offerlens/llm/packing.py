"""Texts gathered by size, and arrays of numbers as compressed bytes for binary columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Gather rows into tables of about ``size`` bytes of ``text``; no text is split."""
    held, so_far = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = min(int(np.searchsorted(ends, before + size - so_far)) + 1, batch.num_rows)
            held.append(batch.slice(at, upto - at))
            so_far += ends[upto - 1] - before
            at = upto
            if so_far >= size:
                yield pa.Table.from_batches(held)
                held, so_far = [], 0
    if held:
        yield pa.Table.from_batches(held)


def cut_by(part: np.ndarray, *columns: np.ndarray) -> tuple:
    """Cut ``columns`` where ``part``, which ascends, changes; returns the parts, then each column's pieces."""
    cuts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
    return part[cuts].astype(np.int32), *(np.split(c, cuts)[1:] for c in columns)


def pack(values: np.ndarray, kind: str) -> bytes:
    """Compress numbers, all first bytes before all second ones; their count comes first."""
    data = np.ascontiguousarray(values, kind)
    planes = data.view(np.uint8).reshape(-1, data.itemsize).T.tobytes()
    return len(data).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    count, size = int.from_bytes(data[:4], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[4:], count * size, "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(size, count).T.copy().view(kind).ravel()
