"""Shuffle integer columns as one compressed block per shard, which is much smaller and faster than shuffling rows."""

import numpy as np
import pyarrow as pa

from wickwork.llm.texts import lengths_to_offsets, mix64

BLOCK_SCHEMA = "shard int, entries long, compressed boolean, block binary"

# Minimum average entries per block to compress. Smaller blocks, typical of high shard counts, aren't worth the
# overhead of one compressor call each.
_COMPRESSION_THRESHOLD = 256


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )


def partition_into_blocks(
    keys: np.ndarray, num_shards: int, *columns: np.ndarray
) -> pa.Table:
    """Hash-partition integer columns by `keys` into one block per non-empty shard."""
    shard_ids = assign_shards(keys, num_shards)
    order = np.argsort(shard_ids, kind="stable")
    return encode_blocks(shard_ids[order], *(column[order] for column in columns))


def encode_blocks(shard_ids: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """Encode entries already sorted by shard into blocks. Compressed blocks use byte planes for a better ratio."""
    bounds = np.append(np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids))
    rows = np.stack(columns, axis=1).view(np.uint8)
    num_blocks = len(bounds) - 1
    if compressed := len(rows) >= _COMPRESSION_THRESHOLD * num_blocks:
        planes = (np.ravel(rows[start:end].T) for start, end in zip(bounds, bounds[1:]))
        blocks = pa.array(
            [pa.compress(block, "zstd", asbytes=True) for block in planes], pa.binary()
        )
    else:
        offsets = (bounds * rows.shape[1]).astype(np.int32)
        blocks = pa.Array.from_buffers(
            pa.binary(), num_blocks, [None, pa.py_buffer(offsets), pa.py_buffer(rows)]
        )
    return pa.table(
        {
            "shard": shard_ids[bounds[:-1]].astype(np.int32),
            "entries": np.diff(bounds),
            "compressed": np.full(num_blocks, compressed),
            "block": blocks,
        }
    )


def decode_blocks(blocks: pa.Table, num_columns: int) -> np.ndarray:
    """Decode blocks back into their integer columns."""
    entry_counts = blocks["entries"].to_numpy()
    compressed = blocks["compressed"].to_numpy()
    bounds = lengths_to_offsets(entry_counts)
    rows = np.empty((bounds[-1], 8 * num_columns), np.uint8)
    for i in np.flatnonzero(compressed):
        planes = pa.decompress(
            blocks["block"][i].as_buffer(), rows.shape[1] * entry_counts[i], "zstd"
        )
        rows[bounds[i] : bounds[i + 1]] = (
            np.frombuffer(planes, np.uint8).reshape(rows.shape[1], -1).T
        )
    raw_bytes = b"".join(blocks["block"].filter(~compressed).to_numpy())
    rows[np.repeat(~compressed, entry_counts)] = np.frombuffer(
        raw_bytes, np.uint8
    ).reshape(-1, rows.shape[1])
    return np.ascontiguousarray(rows.view(np.int64).T)
