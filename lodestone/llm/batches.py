"""Arrow helpers that keep the memory of a Python task bounded, whatever the length of the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Split into words, a text takes some thirty times its size in Python.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``(start, stop)`` of about ``most`` bytes of text each; a longer text gets a range of its own."""
    if not len(texts):
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    groups = (np.cumsum(sizes) - sizes) // most
    edges = np.flatnonzero(np.diff(groups)) + 1
    yield from zip([0, *edges.tolist()], [*edges.tolist(), len(texts)])


def encoded(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
