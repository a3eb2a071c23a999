"""Vectorised word and line splitting and hashing for text batches, using NumPy arrays instead of Python strings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# Session config that shrinks Arrow batches, for jobs that need worker memory for more than the input batch.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "2000000"}

# SplitMix64 increment and multipliers.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `max_bytes` of `column`, to bound task memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + 1
        offsets = [
            *np.flatnonzero(
                np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
            ),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


@dataclass(frozen=True)
class Spans:
    """Byte ranges in `data`, such as words or lines. The spans of text i have indices `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each span, or of its first `max_bytes`, in 8-byte chunks."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        chunk_counts = np.maximum((lengths + 7) >> 3, 1)
        chunk_offsets = 8 * segment_positions(chunk_counts)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        masks = _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
        ]
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets] & masks
        )
        chunk_hashes = mix64(
            chunks + (chunk_offsets + 1).view(np.uint64) * _HASH_INCREMENT
        )
        return mix64(
            np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
            + lengths.view(np.uint64)
        )

    def window_hashes(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the sliding window of `width` spans starting at each span, truncated at the end of its text."""
        padded_indices = np.arange(len(hashes)) + self.owners * (width - 1)
        padded = np.zeros(len(hashes) + len(self.bounds) * (width - 1), np.uint64)
        padded[padded_indices] = hashes
        windows = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            windows *= _HASH_INCREMENT
            windows += padded[shift : shift + len(windows)]
        return mix64(windows[padded_indices])


@dataclass(frozen=True)
class PackedTexts:
    """Newline-terminated UTF-8 texts packed into one byte buffer. Text i starts at `bounds[i]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedTexts:
        """Pack a string column, which must not contain nulls."""
        terminated = pc.binary_join_element_wise(column.cast(pa.string()), "", "\n")
        offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        # Pad with trailing spaces so that `Spans.hashes` can read 8 bytes at any offset.
        data = np.full(offsets[-1] + 8, ord(" "), np.uint8)
        data[:-8] = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        return cls(data, offsets)

    def words(self) -> Spans:
        """Split the texts on ASCII whitespace."""
        return self.runs((self.data != 32) & (self.data - np.uint8(9) > 4))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the contiguous byte ranges where `mask` is true. The mask must exclude newlines and spaces."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def lines(self) -> Spans:
        """Split the texts on newlines. An empty text yields one empty line."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.concatenate([[0], ends + 1])[:-1]
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))
