"""In-memory and serialized representations of sparse suffix array entries.

A *window* is any ``length`` consecutive bytes of a text. Its *anchor* is its minimizer: the
leftmost short substring with the lowest hash (Roberts et al., 2004). Equal windows have the same
anchor at the same offset, and adjacent windows usually share one, so only suffixes that start at an
anchor need sorting. Each suffix stores the *piece* of text that its windows cover.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard

from twintext.functions.arrays import to_numpy
from twintext.llm.words import (
    buffers,
    from_buffers,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

BLOCK_SCHEMA = "bucket int, pieces binary, origins binary"
SPAN_SCHEMA = "doc_key bigint, content_key bigint, start int, end int"

# A piece's source text, its byte range in that text, and its anchor's offset in the piece ("lead").
_ORIGIN_DTYPE = np.dtype(
    [
        ("doc_key", "i8"),
        ("content_key", "i8"),
        ("start", "i4"),
        ("size", "i2"),
        ("lead", "i2"),
    ]
)
MAX_LENGTH = np.iinfo(np.int16).max // 2
WORD_BYTES = 8
_SEGMENT_BYTES = 1 << 16
_COMPRESSION_LEVEL = 6
_NO_WINDOW = np.iinfo(np.uint64).max
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def anchor_size(length: int) -> int:
    """Return the anchor size in bytes: short enough for many windows to share, yet selective."""
    return min(2 * WORD_BYTES, math.ceil(length / 3))


@dataclass(frozen=True)
class Suffixes:
    """Anchored suffixes for windows of ``length`` bytes, stored as ``pieces`` and ``origins``."""

    length: int
    pieces: pa.Array
    origins: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, length: int) -> Iterator[Self]:
        """Yield the suffixes of a batch of texts, one segment at a time."""
        data, text_offsets = buffers(batch["text"])
        doc_keys = to_numpy(batch["doc_key"])
        content_keys = to_numpy(batch["content_key"])
        for offset in range(0, len(data) - length + 1, _SEGMENT_BYTES):
            segment = data[offset : offset + _SEGMENT_BYTES + length - 1]
            anchors = _window_anchors(segment, length)
            boundaries = text_offsets[
                slice(
                    *np.searchsorted(text_offsets, [offset + 1, offset + len(segment)])
                )
            ]
            cross_doc = (boundaries[:, None] - offset - np.arange(1, length)).ravel()
            anchors[cross_doc[(cross_doc >= 0) & (cross_doc < len(anchors))]] = (
                _NO_WINDOW
            )

            starts = run_starts(anchors)
            sizes = np.diff(starts, append=len(anchors)) + length - 1
            is_valid = anchors[starts] != _NO_WINDOW
            starts, sizes = starts[is_valid], sizes[is_valid]
            text_rows = np.searchsorted(text_offsets, offset + starts, "right") - 1
            anchor_offsets = (anchors[starts] & _POSITION_MASK).astype(
                np.int64
            ) - starts
            piece_offsets = offset + starts - text_offsets[text_rows]
            fields = [
                doc_keys[text_rows],
                content_keys[text_rows],
                piece_offsets,
                sizes,
                anchor_offsets,
            ]
            origins = np.asarray(np.rec.fromarrays(fields, _ORIGIN_DTYPE))
            yield cls(length, _gather_slices(segment, starts, sizes), origins)

    @classmethod
    def concat(cls, chunks: Sequence[Self]) -> Self:
        pieces = pa.concat_arrays([chunk.pieces for chunk in chunks])
        return cls(
            chunks[0].length,
            pieces,
            np.concatenate([chunk.origins for chunk in chunks]),
        )

    @classmethod
    def from_blocks(cls, batches: Iterable[pa.RecordBatch], length: int) -> Self:
        """Deserialize the blocks produced by ``to_blocks``."""
        decompress = zstandard.ZstdDecompressor().decompress
        data, records = bytearray(), bytearray()
        for batch in batches:
            for block in batch.to_pylist():
                data += decompress(block["pieces"])
                byte_planes = np.frombuffer(decompress(block["origins"]), np.uint8)
                records += byte_planes.reshape(_ORIGIN_DTYPE.itemsize, -1).T.tobytes()
        origins = np.frombuffer(records, _ORIGIN_DTYPE)
        pieces = from_buffers(
            np.frombuffer(data, np.uint8), lengths_to_offsets(origins["size"])
        )
        return cls(length, pieces, origins)

    def to_blocks(self, rows: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialize ``rows`` as one compressed row per bucket, far smaller than one per suffix."""
        order = np.argsort(buckets, kind="stable")
        sorted_suffixes = self.take(rows[order])
        starts = run_starts(buckets[order])
        data, offsets = sorted_suffixes._buffers
        records = sorted_suffixes.origins.view(np.uint8).reshape(
            -1, _ORIGIN_DTYPE.itemsize
        )
        compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
        block_ranges = list(zip(starts, [*starts[1:], len(order)], strict=False))
        pieces = [
            compress(data[offsets[start] : offsets[end]]) for start, end in block_ranges
        ]
        origins = [
            compress(records[start:end].T.tobytes()) for start, end in block_ranges
        ]
        return pa.record_batch(
            {
                "bucket": pa.array(buckets[order[starts]], pa.int32()),
                "pieces": pa.array(pieces, pa.binary()),
                "origins": pa.array(origins, pa.binary()),
            }
        )

    def __len__(self) -> int:
        return len(self.origins)

    def take(self, rows: np.ndarray) -> Self:
        return type(self)(self.length, self.pieces.take(rows), self.origins.take(rows))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's suffix index and its offset within the piece."""
        counts = self.origins["size"] - self.length + 1
        return np.repeat(np.arange(len(self)), counts), concat_ranges(
            np.zeros_like(counts), counts
        )

    def narrowed(
        self, rows: np.ndarray, window_offsets: np.ndarray, n_windows: np.ndarray | int
    ) -> Self:
        """Return the given suffixes trimmed to ``n_windows`` windows from ``window_offsets``."""
        data, offsets = self._buffers
        origins = self.origins.take(rows)
        origins["start"] += window_offsets
        origins["lead"] -= window_offsets
        origins["size"] = n_windows + self.length - 1
        pieces = _gather_slices(data, offsets[rows] + window_offsets, origins["size"])
        return type(self)(self.length, pieces, origins)

    def anchor_hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each anchor, independent of its low-biased minimizer hash."""
        anchors = self.forwards(anchor_size(self.length))
        powers = np.cumprod(np.full(anchors.shape[1], 0x94D049BB133111EB, np.uint64))
        return ((anchors @ powers) >> 32).astype(np.int64)

    def forwards(self, width: int) -> np.ndarray:
        """Return the first ``width`` bytes of each suffix, zero-padded past its piece's end."""
        data, offsets = self._buffers
        anchor_offsets = self.origins["lead"]
        return _gather_padded_slices(
            data,
            offsets[:-1] + anchor_offsets,
            self.origins["size"] - anchor_offsets,
            width,
        )

    def backwards(self, width: int) -> np.ndarray:
        """Return ``width`` bytes of each piece, read backwards from the anchor end, zero-padded."""
        data, offsets = self._buffers
        sizes = self.origins["lead"] + anchor_size(self.length)
        return _gather_padded_slices(
            data[::-1], len(data) - offsets[:-1] - sizes, sizes, width
        )

    def leading(self, width: int) -> np.ndarray:
        """Return the first ``width`` bytes of each piece, zero-padded."""
        data, offsets = self._buffers
        return _gather_padded_slices(data, offsets[:-1], self.origins["size"], width)

    def spans(self, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
        """Return the non-empty spans extending ``before`` and ``after`` each anchor start."""
        rows = np.flatnonzero(after > 0)
        origins = self.origins.take(rows)
        anchor_starts = origins["start"] + origins["lead"]
        return pa.record_batch(
            {
                "doc_key": origins["doc_key"].copy(),
                "content_key": origins["content_key"].copy(),
                "start": np.int32(anchor_starts - before[rows]),
                "end": np.int32(anchor_starts + after[rows]),
            }
        )

    def whole_spans(self, mask: np.ndarray) -> pa.RecordBatch:
        """Return the full span of each piece selected by ``mask``."""
        anchor_offsets = self.origins["lead"]
        return self.spans(
            anchor_offsets, (self.origins["size"] - anchor_offsets) * mask
        )

    @cached_property
    def _buffers(self) -> tuple[np.ndarray, np.ndarray]:
        return buffers(self.pieces)


def _window_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's anchor, with its hash in the upper 32 bits and position in the lower."""
    size = anchor_size(length)
    count = len(data) - size + 1
    words = np.ndarray(len(data), "<u8", np.pad(data, (0, WORD_BYTES)), strides=(1,))
    words = words & np.uint64((1 << 8 * min(size, WORD_BYTES)) - 1)
    hashes = words[:count] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 29
    hashes += words[max(0, size - WORD_BYTES) :][:count]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes &= ~_POSITION_MASK
    hashes |= np.arange(count, dtype=np.uint64)
    n_covered = 1
    hashes_per_window = length - size + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width`` bytes from each start offset and a mask of the bytes within each size."""
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    mask = np.tri(width + 1, width, -1, bool).take(np.minimum(sizes, width), axis=0)
    return windows[starts], mask


def _gather_padded_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    rows, mask = _rows(data, starts, sizes, width)
    return np.multiply(rows, mask.view(np.uint8), out=rows)


def _gather_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    rows, mask = _rows(data, starts, sizes, int(sizes.max(initial=1)))
    return from_buffers(rows[mask], lengths_to_offsets(sizes))
