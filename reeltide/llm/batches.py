"""Executor-side helpers for Arrow text batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_batch_slices(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices totalling about `target_size` each, to bound memory use."""
    sizes = np.asarray(sizes, dtype=np.int64)
    start_indices = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return starmap(slice, pairwise([*start_indices, len(sizes)]))


def iter_text_chunks(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield chunks of about `target_bytes` bytes without splitting individual texts."""
    return (
        texts[batch_slice]
        for batch_slice in iter_batch_slices(pc.binary_length(texts), target_bytes)
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
