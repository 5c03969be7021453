"""Utilities for iterating over Arrow batches in bounded-size chunks within a task."""

import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_CHUNK_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def utf8_values(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def string_values(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and decoding invalid UTF-8 as replacement characters."""
    return (text.decode(errors="replace") for text in utf8_values(texts))


def iter_words(text: bytes) -> Iterator[bytes]:
    """Yield the words of a text, split on ASCII whitespace. Long texts are split one chunk at a time."""
    return itertools.chain.from_iterable(
        chunk[0].split() for chunk in _CHUNK_PATTERN.finditer(text)
    )


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split all items into consecutive slices of at most ``max_weight``; an oversized item gets its own slice."""
    end_offsets = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - weights[start] + max_weight,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows that are equal in all columns, then the last run's end offset."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(columns[0])]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by numeric keys so that no group spans two tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_boundaries(
            *(batch[key].to_numpy() for key in keys)
        )[-2]
        if last_group_start:
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
