"""NumPy byte buffers and batch tokenization for operators that process every word within a task."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from twintext.functions.arrays import to_numpy

# Bytes of text processed at once, sized so that the derived arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 21
_SPACE = ord(" ")


def build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z, then maps matching bytes to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = build_translation_table(rb"[\x09-\x0D]")


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a column without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary Arrow array from data and offsets; the inverse of ``buffers``."""
    arrow_buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def iter_chunks(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive row slices; each may exceed ``target_size`` by less than its last row."""
    boundaries = [
        *run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist(),
        len(sizes),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_text_chunks(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a text column that hold about ``target_bytes`` each."""
    return iter_chunks(to_numpy(pc.binary_length(texts)), target_bytes)


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on bounded chunks. The first argument is the text."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[rows] for column in columns]
            for rows in iter_text_chunks(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return F.arrow_udf(apply, return_type)


@dataclass(frozen=True)
class TokenizedTexts:
    """The normalized words of a batch of texts.

    ``data`` holds each word followed by one space, indexed by ``offsets``. ``counts`` holds the
    word count of each text, and ``places`` the byte offset of each word in its source text.
    """

    data: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Tokenize binary texts, splitting on bytes that ``translation_table`` maps to spaces."""
        empty, space = (pa.scalar(value, texts.type) for value in (b"", b" "))
        raw, text_offsets = buffers(pc.binary_join_element_wise(texts, empty, space))
        data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        in_word = data != _SPACE
        prev_in_word = np.roll(in_word, 1)
        starts, ends = np.flatnonzero(in_word != prev_in_word).reshape(-1, 2).T
        counts = np.diff(np.searchsorted(starts, text_offsets))
        source_offsets = starts - np.repeat(text_offsets[:-1], counts)
        return cls(
            data[in_word | prev_in_word],
            lengths_to_offsets(ends - starts + 1),
            counts,
            source_offsets,
        )

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow array, each with its trailing space."""
        return from_buffers(self.data, self.offsets)
