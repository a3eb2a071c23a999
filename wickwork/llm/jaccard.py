"""An exact n-gram Jaccard self-join that groups near-duplicate documents into connected components.

1. Convert each document to a sorted array of shingle hashes, keeping one representative of identical sets.
2. Group sets into bands by size. Within a band, split the hash range into more parts than two similar sets can
   differ in, so they must match on at least one whole part (the pigeonhole filter of Deng et al. 2015).
3. Put sets that match on a part in the same candidate bucket, and split buckets into tiles of bounded size.
4. Within a tile, compute an upper bound on the overlap from bitmap popcounts (Sandes et al. 2020), then intersect
   the pairs that can still reach the threshold. Each task emits only edges that merge separate components.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wickwork.llm.columns import pack_columns, unpack_columns, row_key, sanitize_text
from wickwork.llm.components import find_component_roots
from wickwork.llm.texts import PackedTexts, lengths_to_offsets, mix64, slice_batches
from wickwork.operators.joins import salted_join
from wickwork.sources.scratch import Store, materialize, workspace

# The maximum set size in each band.
BAND_UPPER_BOUNDS = [int(8 * 1.5**band) for band in range(48)]
BITS_PER_SHINGLE = 4
BLOCK_SHINGLES = 2_000_000

_BAND_BITS = 6
_BUCKET_KEYS = ["band", "pivot"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "words must be 1 or more, and percent above 0 and at most 100"
            )

    def reached(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def max_difference(self, smaller_size: int) -> int:
        """Return the maximum size of the symmetric difference between two matching sets."""
        return smaller_size * (100 - self.percent) // self.percent


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = 512,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the minimum id in its connected component).

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width produces a
    single shingle. There are no false negatives, and a false positive requires a 64-bit hash collision.
    A tile holds at most two blocks, each of about `block_sets` sets or `BLOCK_SHINGLES` shingles, whichever is smaller.

    Every input row produces a result. Texts that are null or contain no words have no shingles and match nothing.
    Rows with a null id match nothing and get a null component. Rows that share an id are treated as one node with
    the union of their edges. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    with workspace(docs.sparkSession, "jaccard") as store:
        schema = "doc_id long, n_shingles long, fingerprint binary, parts array<long>"
        sketches = store(
            texts.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        identical_sets = store(_group_identical_sets(sketches, store))
        representatives = identical_sets.filter(col("doc_id") == col("original")).hint(
            "shuffle_hash"
        )
        members = store(
            _build_candidate_buckets(
                sketches.join(representatives, ["doc_id", "fingerprint"], "left_semi"),
                store,
            )
        )

        candidate_texts = texts.join(
            members.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
        )
        shingle_sets = store(
            candidate_texts.distinct().mapInArrow(
                partial(_pack_sets, similarity), "doc_id long, shingles binary"
            )
        )
        block_size = least(
            lit(block_sets),
            ceil(BLOCK_SHINGLES / get(lit(BAND_UPPER_BOUNDS), col("band"))),
        )
        edges = _find_bucket_edges(members, shingle_sets, similarity, block_size, store)
        roots = find_component_roots(
            edges.union(identical_sets.select("doc_id", "original")), store
        )
        components = _with_component(sketches.select("doc_id", "n_shingles"), roots)
        return materialize(components, "components")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each component, with its columns unchanged.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    components = find_jaccard_components(docs, similarity)
    id_counts = (
        components.filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_root = col("doc_id") == col("component_id")
    duplicates = materialize(
        id_counts.filter(~is_root | (col("count") > 1)), "duplicates"
    )
    packed_docs = pack_columns(docs, "doc_id", row_key())
    unique_docs = unpack_columns(
        packed_docs.join(duplicates.hint("shuffle_hash"), "doc_id", "left_anti")
    )
    if duplicates.filter(is_root).isEmpty():
        return unique_docs
    duplicate_roots = packed_docs.join(
        duplicates.filter(is_root), "doc_id", "left_semi"
    )
    return unique_docs.union(
        unpack_columns(
            duplicate_roots.groupBy("doc_id").agg(
                min_by("carried", "row_key").alias("carried")
            )
        )
    )


def _group_identical_sets(sketches: DataFrame, store: Store) -> DataFrame:
    """Map each document to its `original`, the minimum id among documents with the same shingle set."""
    valid_docs = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    ).select("doc_id", "fingerprint")
    groups = valid_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_groups = store(groups.filter(col("copies") > 1))
    joined = salted_join(
        valid_docs, duplicate_groups, ["fingerprint"], "copies", "doc_id", "left"
    )
    return joined.select(
        "doc_id", "fingerprint", coalesce("original", "doc_id").alias("original")
    )


def _build_candidate_buckets(sketches: DataFrame, store: Store) -> DataFrame:
    """Return the members of each candidate bucket, keyed by band and `pivot` (the minimum id that has a given part).

    Parts of a band with the same pivot share a bucket, so two near duplicates are compared about once, regardless
    of how many parts they match on.
    """
    doc_parts = sketches.select("doc_id", explode("parts").alias("part"))
    part_counts = doc_parts.groupBy("part").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("holders")
    )
    shared_parts = store(part_counts.filter(col("holders") > 1))
    band = pmod("part", lit(1 << _BAND_BITS)).cast("int").alias("band")
    return (
        salted_join(doc_parts, shared_parts, ["part"], "holders", "doc_id")
        .select(band, "pivot", "doc_id")
        .distinct()
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.hint("shuffle_hash"), col("doc_id") == col("node"), "left")
    return joined.select(*df.columns, coalesce("root", "doc_id").alias("component_id"))


def _find_bucket_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_size: Column,
    store: Store,
) -> DataFrame:
    """Return edges that connect all similar documents within each bucket.

    The first pass compares each block with itself and the pivot, which connects most of a large near-duplicate
    group in linear time. Only members outside their bucket's largest component are then compared with other blocks.
    """

    def compute_edges(tiles: DataFrame) -> DataFrame:
        grouped_tiles = (
            tiles.hint("shuffle_hash")
            .join(shingle_sets, "doc_id")
            .groupBy(*_BUCKET_KEYS, "row", "column")
        )
        return store(
            grouped_tiles.applyInArrow(
                lambda tile: _find_tile_edges(similarity, tile), "node long, root long"
            )
        )

    bucket_sizes = store(
        members.groupBy(*_BUCKET_KEYS).agg(F.count("*").alias("members"))
    )
    members_with_size = salted_join(
        members, bucket_sizes, _BUCKET_KEYS, "members", "doc_id"
    )
    n_blocks = ceil(col("members") / block_size)
    block_ids = when(
        col("doc_id") == col("pivot"), sequence(lit(0), n_blocks - 1)
    ).otherwise(array(_assign_block(n_blocks)))
    diagonal_tiles = members_with_size.select(
        *_BUCKET_KEYS,
        "doc_id",
        col("doc_id").alias("component_id"),
        explode(block_ids).alias("row"),
    )
    edges = compute_edges(diagonal_tiles.withColumn("column", col("row")))
    if bucket_sizes.filter(n_blocks > 1).isEmpty():
        return edges
    roots = find_component_roots(edges, store)
    multi_block_members = store(
        _with_component(members_with_size.filter(n_blocks > 1).drop("members"), roots)
    )
    return roots.union(
        compute_edges(_build_unresolved_tiles(multi_block_members, block_size, store))
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64(*_BUCKET_KEYS, "doc_id"), n_blocks)


def _build_unresolved_tiles(
    members: DataFrame, block_size: Column, store: Store
) -> DataFrame:
    """Build a tile for each pair of blocks in a bucket, skipping pairs entirely within its largest component."""
    bucket_stats = (
        members.groupBy(*_BUCKET_KEYS, "component_id")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.sum("count").alias("members"),
            F.max(struct("count", "component_id")).alias("main"),
        )
    )
    members_with_stats = salted_join(
        members, store(bucket_stats), _BUCKET_KEYS, "members", "doc_id"
    )
    n_unresolved_blocks = ceil((col("members") - col("main.count")) / block_size)
    n_main_blocks = ceil(col("main.count") / block_size)
    is_unresolved = col("component_id") != col("main.component_id")
    block_id = when(is_unresolved, _assign_block(n_unresolved_blocks)).otherwise(
        n_unresolved_blocks + _assign_block(n_main_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        n_unresolved_blocks + when(is_unresolved, n_main_blocks).otherwise(0) - 1,
    )
    paired = members_with_stats.filter(n_unresolved_blocks > 0).withColumn(
        "partner", explode(partner_blocks)
    )
    tile_keys = [
        least(block_id, "partner").alias("row"),
        greatest(block_id, "partner").alias("column"),
    ]
    return paired.select(*_BUCKET_KEYS, "doc_id", "component_id", *tile_keys)


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = PackedTexts.of(pc.ascii_lower(texts)).words()
    window_hashes = words.window_hashes(words.hashes(), width)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingle_sets = []
    for start, count in zip(words.bounds.tolist(), counts.tolist()):
        sorted_hashes = np.sort(window_hashes[start : start + count])
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = _compute_shingle_sets(batch["text"], similarity.words)
        part_keys = [
            compute_part_keys(shingles, similarity) for shingles in shingle_sets
        ]
        offsets = lengths_to_offsets([len(keys) for keys in part_keys]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "fingerprint": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "parts": pa.ListArray.from_arrays(
                    offsets, np.concatenate(part_keys).view(np.int64)
                ),
            }
        )


def compute_part_keys(shingles: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Return keys for a set's parts, such that two matching sets share a key in the smaller set's band.

    Sets that differ in d shingles differ in at most d parts, so their first d + 1 parts in any common order
    include a shared one. The largest parts come first because unrelated sets rarely match on them.
    """
    size = len(shingles)
    if not size:
        return shingles
    prefix_sums = np.cumulative_sum(shingles, include_initial=True)
    keys = []
    min_match_size = -(-size * similarity.percent // 100)
    for band in range(
        bisect_left(BAND_UPPER_BOUNDS, min_match_size),
        bisect_left(BAND_UPPER_BOUNDS, size) + 1,
    ):
        n_parts = (similarity.max_difference(BAND_UPPER_BOUNDS[band]) + 1) * 9 // 8
        range_starts = np.arange(n_parts, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_parts
        )
        offsets = np.append(np.searchsorted(shingles, range_starts), size)
        prefix_length = (
            similarity.max_difference(min(size, BAND_UPPER_BOUNDS[band])) + 1
        )
        top_parts = np.argsort(offsets[:-1] - offsets[1:], kind="stable")[
            :prefix_length
        ]
        checksums = (
            prefix_sums[offsets[top_parts + 1]]
            - prefix_sums[offsets[top_parts]]
            + range_starts[top_parts]
        )
        keys.append(mix64(checksums) << _BAND_BITS | band)
    return np.concatenate(keys)


def _pack_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        packed = [
            shingles.tobytes()
            for shingles in _compute_shingle_sets(batch["text"], similarity.words)
        ]
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": packed})


def build_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, as a row of 64-bit words in which each shingle toggles the bit it hashes to.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference.
    """
    n_bits = 64 << (BITS_PER_SHINGLE * max(map(len, shingle_sets)) // 64).bit_length()
    toggle_counts = (
        np.bincount((shingles & (n_bits - 1)).view(np.int64), minlength=n_bits)
        for shingles in shingle_sets
    )
    return np.stack([np.packbits(count & 1 == 1) for count in toggle_counts]).view(
        np.uint64
    )


def _find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Merge the components of similar members in a tile, and return edges from old component ids to new roots."""
    tile = tile.take(pc.sort_indices(pc.binary_length(tile["shingles"])))
    shingle_sets = [
        np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitmaps = build_bitmaps(shingle_sets)
    candidate_ends = np.searchsorted(similarity.percent * sizes, 100 * sizes, "right")
    initial_roots = tile["component_id"].to_numpy()
    roots = initial_roots.copy()
    for i in range(len(shingle_sets) - 1):
        candidates = (
            i + 1 + np.flatnonzero(roots[i + 1 : candidate_ends[i]] != roots[i])
        )
        size_sums = sizes[i] + sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            1, dtype=np.int64
        )
        for j in candidates[
            similarity.reached((size_sums - hamming_distances) // 2, size_sums)
        ]:
            if roots[j] != roots[i]:
                probed = shingle_sets[j].take(
                    np.searchsorted(shingle_sets[j], shingle_sets[i]), mode="clip"
                )
                if similarity.reached(
                    np.count_nonzero(probed == shingle_sets[i]), sizes[i] + sizes[j]
                ):
                    min_root, max_root = sorted((roots[i], roots[j]))
                    roots[roots == max_root] = min_root
    return pa.table(
        {
            "node": initial_roots[roots != initial_roots],
            "root": roots[roots != initial_roots],
        }
    )
