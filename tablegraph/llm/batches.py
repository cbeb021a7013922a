"""Texts of Arrow batches as plain bytes, in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls in a row, and where each text begins and ends."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_parts(batch: pa.RecordBatch, column: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have at most ``most_bytes`` together; a longer text stands alone."""
    bounds = text_bytes(batch.column(column))[1]
    done = 0
    while done < len(batch):
        end = max(done + 1, int(np.searchsorted(bounds, bounds[done] + most_bytes, "right")) - 1)
        yield batch.slice(done, end - done)
        done = end
