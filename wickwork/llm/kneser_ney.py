"""A trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998), sharded over a cluster.

A trigram is stored as three word ids and looked up by their 64-bit hash. Trigrams are shuffled in compressed blocks,
one per shard, at a few bytes per trigram. The vocabulary is also a table, so the whole model is distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from wickwork.llm.blocks import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    decode_blocks,
    assign_shards,
    encode_blocks,
)
from wickwork.llm.texts import (
    PackedTexts,
    lengths_to_offsets,
    segment_positions,
    segment_sums,
    mix64,
    slice_batches,
)
from wickwork.operators.joins import broadcast_if_small
from wickwork.sources.scratch import ScratchTableStore, Store, workspace

START, END, UNKNOWN, FIRST_WORD = range(4)
# An out-of-vocabulary word is treated as one of this many equally likely words.
UNKNOWN_WORDS = 2**24

# A requester is a batch of texts, identified by `asker`. Its blocks reference texts by their index in the batch
# (`rows`), and only the first block carries the row keys.
_REQUESTER_SCHEMA = f"{BLOCK_SCHEMA}, asker long, row_keys array<long>"
_PARTIAL_ENCODING_SCHEMA = f"{_REQUESTER_SCHEMA}, missing array<long>"
_WORD_LOOKUP_SCHEMA = f"{BLOCK_SCHEMA}, asker long"
_ENCODED_SCHEMA = f"{_REQUESTER_SCHEMA}, log_likelihood array<long>, events array<long>"
_REQUEST_SCHEMA = f"{_REQUESTER_SCHEMA}, rows array<int>, trigrams array<int>"
_RESPONSE_SCHEMA = (
    "asker long, row_keys array<long>, rows array<int>, log_likelihood array<long>"
)
_MIN_SHARDS_PER_PASS = 4
# Encoding texts and converting counts to weights each keep three copies on disk, so large jobs do both in parts.
_PARTS = 3
_SLICE_BYTES = 2 << 20
# Sum logarithms as fixed-point integers so the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 2**20
_COUNT_COLUMNS = (
    "predecessors",
    "total",
    "once",
    "twice",
    "more",
    "bigrams",
    "trigrams",
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from each known word to its id (`number`) and weight.

    The hashes of the `common` words are broadcast in id order, and their `weights` as an array indexed by id.
    All other words are looked up by joining the `rare` table (`word`, `number`, `weight`).
    """

    common: Broadcast[np.ndarray]
    weights: Broadcast[np.ndarray]
    rare: DataFrame

    @classmethod
    def of(
        cls, word_counts: DataFrame, store: Store, max_common_words: int
    ) -> Vocabulary:
        """Assign each `word` an id and a weight of 0. The most frequent words by `uses` become the common words."""
        top_words = store(
            word_counts.orderBy(desc("uses"), "word").limit(max_common_words)
        )
        common = (
            top_words.toArrow().sort_by([("uses", "descending")])["word"].to_numpy()
        )
        first_rare_id = FIRST_WORD + len(common)
        rare = word_counts.join(F.broadcast(top_words), "word", "left_anti").select(
            "word",
            (monotonically_increasing_id() + first_rare_id).alias("number"),
            lit(0).alias("weight"),
        )
        broadcast = word_counts.sparkSession.sparkContext.broadcast
        return cls(
            broadcast(common), broadcast(np.zeros(first_rare_id, np.int64)), store(rare)
        )

    def numbers(self) -> DataFrame:
        """Return every word id (`number`) in use, including START, END and UNKNOWN."""
        return self.rare.select("number").union(
            self.rare.sparkSession.range(len(self.weights.value))
        )

    def weighted(self, weights: DataFrame, store: Store) -> Vocabulary:
        """Return a copy of the vocabulary with the given `weight` for each `number`."""
        weights = weights.select("number", "weight")
        common_weights = (
            weights.where(col("number") < len(self.weights.value))
            .toArrow()
            .sort_by("number")["weight"]
        )
        rare = store(
            self.rare.drop("weight").join(weights.hint("shuffle_hash"), "number")
        )
        return Vocabulary(
            self.common,
            weights.sparkSession.sparkContext.broadcast(common_weights.to_numpy()),
            rare,
        )

    def numbered(self, texts: DataFrame, store: Store, task_words: int) -> DataFrame:
        """Encode texts as word ids, returning one row per requester.

        Each row holds the token stream as a block, plus each text's key, sum of weights and number of `events`.
        Lookups of words outside the common set are deduplicated per requester.
        """
        weights = self.weights
        with workspace(texts.sparkSession, "word-numbers") as temp_store:
            partial_encodings = temp_store(
                texts.select("row_key", "text").mapInArrow(
                    partial(_draft, self.common), _PARTIAL_ENCODING_SCHEMA
                )
            )
            matches = temp_store(
                self._found(partial_encodings.select("asker", "missing"), task_words)
            )
            cogrouped = (
                partial_encodings.drop("missing")
                .groupBy("asker")
                .cogroup(matches.groupBy("asker"))
            )
            return store(
                cogrouped.applyInArrow(
                    lambda encoding, rare: _resolve_missing_words(
                        weights.value, encoding, rare
                    ),
                    _ENCODED_SCHEMA,
                )
            )

    def _found(self, requesters: DataFrame, task_words: int) -> DataFrame:
        """Look up each requester's `missing` words and return blocks of the position, id and weight of each match.

        Missing and rare words are co-partitioned into shards of about `task_words` words in total, so the shard
        count scales with both the input and the vocabulary. A requester sends one block per shard instead of one
        row per word.
        """
        sizes = requesters.select(size("missing").alias("words")).union(
            self.rare.select(lit(1))
        )
        shards = (sizes.agg(F.sum("words")).first()[0] or 0) // task_words + 1
        request_blocks = requesters.mapInArrow(
            partial(_build_word_requests, shards), _WORD_LOOKUP_SCHEMA
        )
        vocabulary_blocks = self.rare.mapInArrow(
            partial(_partition_vocabulary, shards), BLOCK_SCHEMA
        )
        cogrouped = request_blocks.groupBy("shard").cogroup(
            vocabulary_blocks.groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lambda requests, words: _look_up_words(requests, words), _WORD_LOOKUP_SCHEMA
        )


@dataclass(frozen=True)
class TrigramModel:
    """A language model in which a text's log-likelihood is the sum of its unigram, bigram and trigram weights.

    Unigram weights are stored in `vocabulary`, and the rest in `weights` as blocks by shard. Unseen n-grams have
    a weight of 0.
    """

    vocabulary: Vocabulary
    weights: DataFrame
    shards: int

    @classmethod
    def fit(
        cls, texts: DataFrame, store: Store, vocabulary_size: int, shard_words: int
    ) -> TrigramModel:
        """Fit the model on all trigrams in the `text` column, without pruning, using one shard per `shard_words` words.

        The vocabulary contains every word that occurs at least twice. The `vocabulary_size` most frequent words are
        broadcast as an optimization that doesn't affect results. Counts are aggregated by full trigram first, so no
        later grouping key has more entries than the vocabulary has words.
        """
        if vocabulary_size < 1:
            raise ValueError("vocabulary_size must be 1 or more")
        texts = texts.select("text")
        with ScratchTableStore("trigram-counts") as scratch:
            vocabulary, counts, shards = _count_ngrams(
                texts, scratch, vocabulary_size, shard_words
            )
            lower_orders, ngram_discounts = _estimate_lower_orders(
                counts, vocabulary.numbers(), scratch.store
            )
            weights = [
                _weights(part, lower_orders, ngram_discounts, store)
                for part in _consume_shard_batches(counts, shards, scratch)
            ]
            return cls(
                vocabulary.weighted(lower_orders, store),
                reduce(DataFrame.union, weights),
                shards,
            )

    def log_perplexities(
        self, texts: DataFrame, store: Store, task_words: int, passes: int = 1
    ) -> DataFrame:
        """Return `n_words` and `log_perplexity` (natural log, including the END token) of `text` for each `row_key`.

        Trigrams are routed to a shard by their first two words. A shard that receives more than `task_words`
        lookups is replicated across enough salt buckets (`lanes`) that a frequent bigram can't overload a task.
        Texts are stored as word ids and scored one part at a time, in about `passes` passes in total, so only a
        fraction of their words and a smaller fraction of their trigrams are on disk at once.
        """
        shard_step = max(-(-self.shards // passes), _MIN_SHARDS_PER_PASS)
        n_parts = min(-(-self.shards // shard_step), _PARTS)

        def score_part(part_id: int) -> DataFrame:
            part_texts = texts.where(pmod(xxhash64("row_key"), lit(n_parts)) == part_id)
            with workspace(texts.sparkSession, "numbered-texts") as temp_store:
                encoded = self.vocabulary.numbered(part_texts, temp_store, task_words)
                return store(
                    self._scores(encoded, temp_store, task_words, shard_step * n_parts)
                )

        return reduce(DataFrame.union, map(score_part, range(n_parts)))

    def _scores(
        self, encoded: DataFrame, store: Store, task_words: int, shards_per_pass: int
    ) -> DataFrame:
        """Compute `log_perplexities` for encoded texts, querying `shards_per_pass` shards at a time."""
        request_counts = encoded.mapInArrow(
            partial(_count_trigram_requests, self.shards), "shard int, entries long"
        )
        salt_counts = store(
            request_counts.groupBy("shard").agg(
                ceil(F.sum("entries") / task_words).alias("lanes")
            )
        )
        pass_sums = [
            store(
                self._sums(encoded, salt_counts, range(start, start + shards_per_pass))
            )
            for start in range(0, self.shards, shards_per_pass)
        ]
        per_text = arrays_zip(
            col("row_keys").alias("row_key"), "log_likelihood", "events"
        )
        unigram_sums = encoded.select(inline(per_text), lit(1).alias("ends"))
        sums = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            pass_sums,
            unigram_sums,
        )
        return sums.groupBy("row_key").agg(
            (F.sum("events") / F.sum("ends") - 1).cast("long").alias("n_words"),
            (-F.sum("log_likelihood") / F.sum("events") / _FIXED_POINT_SCALE).alias(
                "log_perplexity"
            ),
        )

    def _sums(
        self, encoded: DataFrame, salt_counts: DataFrame, shards: range
    ) -> DataFrame:
        """Return each text's partial `log_likelihood` from the given shards, aggregating responses per requester."""

        def group_by_salted_shard(blocks: DataFrame, salt: Column) -> GroupedData:
            salted = blocks.join(broadcast_if_small(salt_counts), "shard").withColumn(
                "lane", salt
            )
            return salted.drop("lanes").groupBy("shard", "lane")

        request_blocks = encoded.drop("log_likelihood", "events").mapInArrow(
            partial(_build_trigram_requests, self.shards, shards), _REQUEST_SCHEMA
        )
        grouped_requests = group_by_salted_shard(
            request_blocks, pmod(xxhash64("asker"), col("lanes"))
        )
        weights = self.weights.where(col("shard").between(shards[0], shards[-1]))
        weights = group_by_salted_shard(
            weights, explode(sequence(lit(0), col("lanes") - 1))
        )
        responses = grouped_requests.cogroup(weights).applyInArrow(
            lambda requests, weight_blocks: _score_trigram_requests(
                requests, weight_blocks
            ),
            _RESPONSE_SCHEMA,
        )
        return responses.groupBy("asker").applyInArrow(
            lambda group: _sum_log_likelihoods(group),
            _long_columns_ddl("row_key", "log_likelihood"),
        )


def _count_ngrams(
    texts: DataFrame,
    scratch: ScratchTableStore,
    max_common_words: int,
    shard_words: int,
) -> tuple[Vocabulary, DataFrame, int]:
    """Return the vocabulary of the texts, their n-gram counts as blocks by shard, and the number of shards."""
    with workspace(texts.sparkSession, "word-counts") as temp_store:
        partial_counts = texts.mapInArrow(_count_words, "word long, uses long")
        word_counts = temp_store(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        vocabulary = Vocabulary.of(
            word_counts.where(col("uses") > 1), scratch.store, max_common_words
        )
        shards = (word_counts.agg(F.sum("uses")).first()[0] or 0) // shard_words + 1

        encoded = vocabulary.numbered(
            texts.withColumn("row_key", lit(0).cast("long")), temp_store, shard_words
        )
        grouped_counts = encoded.mapInArrow(
            partial(_count_trigrams, shards), BLOCK_SCHEMA
        ).groupBy("shard")
        merged_counts = scratch.store(
            grouped_counts.applyInArrow(
                lambda blocks: _merge_counts(blocks, shards), BLOCK_SCHEMA
            )
        )
    counts = scratch.store(
        merged_counts.groupBy("shard").applyInArrow(
            lambda blocks: _add_bigrams(blocks, shards), BLOCK_SCHEMA
        )
    )
    scratch.discard(merged_counts)
    return vocabulary, counts, shards


def _consume_shard_batches(
    counts: DataFrame, shards: int, scratch: ScratchTableStore
) -> Iterator[DataFrame]:
    """Yield the counts in batches of whole shards, discarding each after use to free disk space for the weights."""
    shard_batches = [counts]
    batch_size = max(-(-shards // _PARTS), _MIN_SHARDS_PER_PASS)
    if shards > batch_size:
        shard_batches = [
            scratch.store(
                counts.where(col("shard").between(start, start + batch_size - 1))
            )
            for start in range(0, shards, batch_size)
        ]
        scratch.discard(counts)
    for batch in shard_batches:
        yield batch
        scratch.discard(batch)


def _weights(
    counts: DataFrame,
    lower_orders: DataFrame,
    ngram_discounts: list[np.ndarray],
    store: Store,
) -> DataFrame:
    """Compute weights from sharded counts. Each shard receives only the lower-order estimates for its own words."""
    with workspace(counts.sparkSession, "shard-words") as temp_store:
        shard_word_ids = counts.groupBy("shard").applyInArrow(
            lambda blocks: _get_distinct_words(blocks), "shard int, number long"
        )
        shard_estimates = temp_store(
            shard_word_ids.join(
                lower_orders.drop("weight").hint("shuffle_hash"), "number"
            )
        )
        cogrouped = counts.groupBy("shard").cogroup(shard_estimates.groupBy("shard"))
        return store(
            cogrouped.applyInArrow(
                lambda blocks, estimates: _compute_weights(
                    *ngram_discounts, blocks, estimates
                ),
                BLOCK_SCHEMA,
            )
        )


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the word count of each text.

    When a word repeats consecutively, each position in the run becomes a distinct token. A trigram model can't
    capture run length, and would otherwise score a word repeated a hundred times as more predictable than prose.
    """
    words = PackedTexts.of(texts).words()
    hashes = words.hashes()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[words.bounds] = True
    return (
        hashes.view(np.int64)
        + segment_positions(np.diff(np.flatnonzero(is_run_start))),
        words.counts,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        yield pa.record_batch(
            list(np.unique_counts(_hash_tokens(batch["text"])[0])), ["word", "uses"]
        )


def _draft(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partially encoded row per requester, with a stream of word ids: START START words END per text.

    Words outside the common set are listed in `missing`. They get temporary ids that follow the common ids, in the
    order of that list.
    """
    common_index = pd.Index(common.value)
    for requester_id, batch in enumerate(
        slice_batches(batches, _SLICE_BYTES), TaskContext.get().partitionId() << 32
    ):
        hashes, counts = _hash_tokens(batch["text"])
        word_ids = common_index.get_indexer(hashes)
        missing_codes, missing = pd.factorize(hashes[word_ids < 0])
        word_ids[word_ids < 0] = len(common_index) + missing_codes
        offsets = lengths_to_offsets(counts + 3)
        stream = np.full(offsets[-1] + 2, START)
        stream[np.repeat(offsets[:-1] + 2, counts) + segment_positions(counts)] = (
            word_ids + FIRST_WORD
        )
        stream[offsets[1:] - 1] = END
        yield from _build_requester_row(
            requester_id, stream, row_keys=batch["row_key"].to_numpy(), missing=missing
        ).to_batches()


def _build_word_requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each requester's missing words into blocks, along with their positions in its `missing` list."""
    for batch in batches:
        for requester_id, missing in zip(batch["asker"], batch["missing"]):
            words = missing.values.to_numpy()
            blocks = partition_into_blocks(words, shards, words, np.arange(len(words)))
            yield from blocks.append_column(
                "asker", pa.repeat(requester_id, len(blocks))
            ).to_batches()


def _partition_vocabulary(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, word_ids, weights = (
            batch[name].to_numpy().astype(np.int64)
            for name in ("word", "number", "weight")
        )
        yield from partition_into_blocks(
            words, shards, words, word_ids, weights
        ).to_batches()


def _look_up_words(requests: pa.Table, vocabulary_blocks: pa.Table) -> pa.Table:
    """For each request block, return a block with the position, id and weight of the words found in this shard."""
    words, word_ids, weights = decode_blocks(vocabulary_blocks, 3)
    word_index = pd.Index(words)
    responses = [requests.slice(0, 0)]
    for blocks in map(pa.table, slice_batches(requests.to_batches(), column="block")):
        requested_words, positions = decode_blocks(blocks, 2)
        indices = word_index.get_indexer(requested_words)
        block_ids = np.repeat(np.arange(len(blocks)), blocks["entries"].to_numpy())
        is_match = indices >= 0
        response = encode_blocks(
            block_ids[is_match],
            positions[is_match],
            word_ids[indices[is_match]],
            weights[indices[is_match]],
        )
        responses.append(
            response.append_column("asker", blocks["asker"].take(response["shard"]))
        )
    return pa.concat_tables(responses)


def _resolve_missing_words(
    common_weights: np.ndarray, partial_encoding: pa.Table, rare_matches: pa.Table
) -> pa.Table:
    """Replace temporary ids with vocabulary ids (UNKNOWN if not found), and sum each text's word weights."""
    (stream,) = decode_blocks(partial_encoding, 1)
    word_ids = np.arange(max(stream.max() + 1, len(common_weights)))
    word_ids[len(common_weights) :] = UNKNOWN
    positions, rare_ids, rare_weights = decode_blocks(rare_matches, 3)
    weights = common_weights[word_ids]
    temp_ids = len(common_weights) + positions
    word_ids[temp_ids], weights[temp_ids] = rare_ids, rare_weights
    offsets = np.append(0, np.flatnonzero(stream == END) + 1)
    return _build_requester_row(
        partial_encoding["asker"][0].as_py(),
        word_ids[stream],
        row_keys=pc.list_flatten(partial_encoding["row_keys"]).to_numpy(),
        log_likelihood=segment_sums(weights[stream], offsets) - weights[START],
        events=np.diff(offsets) - 2,
    )


def _build_requester_row(
    requester_id: int, stream: np.ndarray, **list_columns: np.ndarray
) -> pa.Table:
    row = encode_blocks(np.zeros(len(stream), np.uint8), stream).append_column(
        "asker", [[requester_id]]
    )
    for name, values in list_columns.items():
        row = row.append_column(
            name, _to_list_array(np.array([0, len(values)]), values)
        )
    return row


def _iter_requesters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each requester's row and its decoded token stream."""
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            yield row, decode_blocks(pa.table(row), 1)[0]


def _trigrams(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the first, second and third words of the trigrams starting at the given stream positions."""
    return np.stack([stream[shift:][starts] for shift in range(3)])


def _hash_ngrams(*words: np.ndarray) -> np.ndarray:
    """Hash n-grams, given one array per word position."""
    return reduce(
        lambda acc, next_words: mix64(acc.view(np.uint64)).view(np.int64) + next_words,
        words,
    )


def _sum_by_ngram(
    ngrams: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, the sum of `values` for each, and the indices mapping each entry to its n-gram."""
    keys, inverse = np.unique_inverse(_hash_ngrams(*ngrams))
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return (
        ngrams.take(unique_indices, axis=1),
        np.bincount(inverse, values, len(keys)).astype(values.dtype),
        inverse,
    )


def _count_trigrams(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, stream in _iter_requesters(batches):
        starts = np.flatnonzero(stream[2:] != START)
        trigrams, counts, _ = _sum_by_ngram(
            _trigrams(stream, starts), np.ones_like(starts)
        )
        yield from partition_into_blocks(
            _hash_ngrams(*trigrams), shards, *trigrams, counts
        ).to_batches()


def _merge_counts(blocks: pa.Table, shards: int) -> pa.Table:
    entries = decode_blocks(blocks, 4)
    trigrams, counts, _ = _sum_by_ngram(entries[:3], entries[3])
    return partition_into_blocks(_hash_ngrams(*trigrams[1:]), shards, *trigrams, counts)


def _add_bigrams(blocks: pa.Table, shards: int) -> pa.Table:
    """Attach to each trigram the continuation count of its last two words, and add an entry for each bigram.

    The continuation count is the number of distinct words preceding a bigram, or its raw count if it starts a text.
    A bigram is stored as a trigram ending in START, with a count of 0.
    """
    entries = decode_blocks(blocks, 4)
    bigrams, continuations, inverse = _sum_by_ngram(
        entries[1:3], np.where(entries[1] == START, entries[3], 1)
    )
    zeros = np.zeros_like(continuations)
    return pa.concat_tables(
        [
            partition_into_blocks(
                _hash_ngrams(*entries[:2]), shards, *entries, continuations[inverse]
            ),
            partition_into_blocks(
                _hash_ngrams(*bigrams),
                shards,
                *bigrams,
                zeros + START,
                zeros,
                continuations,
            ),
        ]
    )


def _compute_count_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial `_COUNT_COLUMNS` by word id. The last two instead hold bigram and trigram counts of counts up to 4."""
    for batch in slice_batches(batches, column="block"):
        entries = decode_blocks(pa.table(batch), 5)
        counts = entries[3]
        first, second, _, _, continuations = entries[:, counts == 0]
        codes, word_ids = pd.factorize(np.concatenate([np.arange(5), first, second]))
        first, second = np.split(codes[5:], 2)
        bincount = partial(np.bincount, minlength=len(word_ids))
        yield pa.record_batch(
            [
                word_ids,
                bincount(second),
                bincount(first, continuations).astype(np.int64),
                *(
                    bincount(first[np.minimum(continuations, 3) == count])
                    for count in (1, 2, 3)
                ),
                bincount(continuations[continuations <= 4]),
                bincount(counts[counts <= 4]),
            ],
            ["number", *_COUNT_COLUMNS],
        )


def _estimate_lower_orders(
    counts: DataFrame, word_ids: DataFrame, store: Store
) -> tuple[DataFrame, list[np.ndarray]]:
    """Return the lower-order estimates for each word, plus the bigram and trigram discounts.

    The estimates are the word's `unigram` probability, the `total` and `backoff` of its bigrams, and its `weight`.
    The weight is the word's contribution to the log-likelihood when it was never seen with either adjacent word.
    """
    partial_stats = counts.mapInArrow(
        _compute_count_stats, _long_columns_ddl("number", *_COUNT_COLUMNS)
    )
    stats = store(
        partial_stats.groupBy("number").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )
    word_id = col("number")
    predecessors = col("predecessors")
    n_bigrams, n_unigrams, *counts_of_counts = (
        value or 0
        for value in stats.agg(
            F.sum(predecessors),
            count_if(predecessors > 0),
            *(count_if(predecessors == count) for count in range(5)),
            *(
                F.sum(when(word_id == count, col(name)))
                for name in _COUNT_COLUMNS[-2:]
                for count in range(5)
            ),
        ).first()
    )
    unigram_discounts, *ngram_discounts = map(
        discounts, np.reshape(counts_of_counts, (3, 5))
    )

    uniform_mass = (
        unigram_discounts[1:]
        @ [
            counts_of_counts[1],
            counts_of_counts[2],
            n_unigrams - counts_of_counts[1] - counts_of_counts[2],
        ]
        / n_bigrams
        if n_bigrams
        else 1
    )
    word_discount = get(
        lit(unigram_discounts.tolist()), least(predecessors, lit(3)).cast("int")
    )
    unigram = (predecessors - word_discount) / max(n_bigrams, 1) + float(
        uniform_mass
    ) / word_ids.count()
    discount_mass = sum(
        col(name) * discount
        for name, discount in zip(_COUNT_COLUMNS[2:5], ngram_discounts[0][1:].tolist())
    )
    backoff = coalesce(try_divide(discount_mass, "total"), lit(1.0))
    word_prob = (
        when(word_id == START, 1.0)
        .when(word_id == UNKNOWN, unigram / UNKNOWN_WORDS)
        .otherwise(unigram)
    )
    weight = rint(log(word_prob * backoff) * _FIXED_POINT_SCALE).cast("long")
    lower_orders = (
        word_ids.join(stats.hint("shuffle_hash"), "number", "left")
        .fillna(0)
        .select(
            "number",
            unigram.alias("unigram"),
            "total",
            backoff.alias("backoff"),
            weight.alias("weight"),
        )
    )
    return store(lower_orders), ngram_discounts


def discounts(with_count: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, where `with_count[c]` is the number of n-grams with count c.

    If sparse data leaves the estimate undefined or out of range, fall back to 0.5, 1 and 1.5 for nonzero counts.
    """
    counts = np.arange(1, 4)
    frequencies = with_count[1:5]
    if frequencies.all():
        estimate = (
            counts
            - (counts + 1)
            * frequencies[0]
            / (frequencies[0] + 2 * frequencies[1])
            * frequencies[1:]
            / frequencies[:-1]
        )
        if (estimate > 0).all():
            return np.append(0, estimate)
    return np.append(0, counts / 2)


def _apply_discounts(counts: np.ndarray, discount_by_count: np.ndarray) -> np.ndarray:
    return counts - discount_by_count[np.minimum(counts, 3)]


def _get_distinct_words(blocks: pa.Table) -> pa.Table:
    """Return the distinct word ids in a shard's counts."""
    word_ids = pd.unique(decode_blocks(blocks, 5)[:3].ravel())
    return pa.table(
        {"shard": pa.repeat(blocks["shard"][0], len(word_ids)), "number": word_ids}
    )


def _compute_weights(
    bigram_discounts: np.ndarray,
    trigram_discounts: np.ndarray,
    blocks: pa.Table,
    lower_orders: pa.Table,
) -> pa.Table:
    """Convert a shard's counts to weights, given the `_estimate_lower_orders` output for its words.

    An observed n-gram's weight is the log ratio of its probability to its backoff probability. A bigram is stored
    as a trigram ending in START, and its weight also includes the penalty for backing off from it as a context.
    """
    entries = decode_blocks(blocks, 5)
    word_index = pd.Index(lower_orders["number"].to_numpy())
    unigram, total, backoff = (
        lower_orders[name].to_numpy() for name in ("unigram", "total", "backoff")
    )

    def compute_bigram_terms(
        first: np.ndarray, second: np.ndarray, continuations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the two terms of P(second | first): the discounted bigram probability and the backoff probability."""
        first = word_index.get_indexer(first)
        second = word_index.get_indexer(second)
        discounted_prob = _apply_discounts(
            continuations, bigram_discounts
        ) / np.maximum(total[first], 1)
        return discounted_prob, backoff[first] * unigram[second]

    def encode_weights(ngrams: np.ndarray, factors: np.ndarray) -> pa.Table:
        weights = np.rint(np.log(factors) * _FIXED_POINT_SCALE).astype(np.int64)
        return encode_blocks(
            np.full(len(weights), blocks["shard"][0].as_py()), *ngrams, weights
        )

    counts, continuations = entries[3:]
    bigrams, context_totals, inverse = _sum_by_ngram(entries[:2], counts)
    discount_mass = np.bincount(inverse, trigram_discounts[np.minimum(counts, 3)])
    discounted_prob, backoff_term = compute_bigram_terms(
        *bigrams, np.bincount(inverse, continuations * (counts == 0)).astype(np.int64)
    )
    factors = (1 + discounted_prob / backoff_term) * np.where(
        context_totals > 0, discount_mass / np.maximum(context_totals, 1), 1
    )
    bigram_block = encode_weights(
        np.vstack([bigrams, np.full_like(context_totals, START)]), factors
    )

    # Sort trigrams by their leading bigram to improve compression.
    observed = np.flatnonzero(counts)
    observed = observed[np.argsort(inverse[observed])]
    trigrams = entries[:3].take(observed, axis=1)
    backoff_term = discount_mass[inverse[observed]] * sum(
        compute_bigram_terms(*trigrams[1:], continuations[observed])
    )
    trigram_block = encode_weights(
        trigrams,
        1 + _apply_discounts(counts[observed], trigram_discounts) / backoff_term,
    )
    return pa.concat_tables([bigram_block, trigram_block])


def _assign_trigram_shards(
    stream: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's shard and whether its first two tokens lie within one text, padding included."""
    return (
        assign_shards(_hash_ngrams(stream[:-2], stream[1:-1]), shards),
        stream[:-2] != END,
    )


def _count_trigram_requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, stream in _iter_requesters(batches):
        shard_ids, in_text = _assign_trigram_shards(stream, shards)
        counts = np.bincount(shard_ids[in_text])
        yield pa.record_batch(
            {
                "shard": np.flatnonzero(counts).astype(np.int32),
                "entries": counts[counts > 0],
            }
        )


def _build_trigram_requests(
    shards: int, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield trigram blocks for the `wanted` shards, each with its source text indices and trigram count per text."""
    for row, stream in _iter_requesters(batches):
        shard_ids, in_text = _assign_trigram_shards(stream, shards)
        starts = np.flatnonzero(
            in_text & (shard_ids >= wanted.start) & (shard_ids < wanted.stop)
        )
        text_ends = np.flatnonzero(~in_text)
        text_indices = np.searchsorted(text_ends, starts)
        order = np.argsort(shard_ids[starts], kind="stable")
        shard_ids = shard_ids[starts[order]]
        text_indices = text_indices[order]
        blocks = encode_blocks(shard_ids, *_trigrams(stream, starts[order]))
        run_starts = np.flatnonzero(
            np.diff(shard_ids, prepend=-1) | np.diff(text_indices, prepend=-1)
        )
        block_offsets = np.searchsorted(
            run_starts, lengths_to_offsets(blocks["entries"].to_numpy())
        )
        yield from pa.table(
            {
                **dict(zip(blocks.column_names, blocks.columns)),
                "asker": np.repeat(row["asker"].to_numpy(), len(blocks)),
                "row_keys": _to_list_array(
                    np.sign(block_offsets) * len(text_ends), row["row_keys"].flatten()
                ),
                "rows": _to_list_array(
                    block_offsets, text_indices[run_starts].astype(np.int32)
                ),
                "trigrams": _to_list_array(
                    block_offsets,
                    np.diff(run_starts, append=len(starts)).astype(np.int32),
                ),
            }
        ).to_batches()


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class _ShardWeights:
    """A lookup index for one shard's weights. Misses map to index -1, which holds the zero weight for unseen n-grams."""

    def __init__(self, blocks: pa.Table):
        first, second, third, weights = decode_blocks(blocks, 4)
        bigram_keys = _hash_ngrams(first, second)
        is_bigram = third == START
        self._pairs = pd.Index(bigram_keys[is_bigram])
        self._pair_weights = np.append(weights[is_bigram], 0)
        self._trigrams = pd.Index(_hash_ngrams(bigram_keys, third)[~is_bigram])
        self._weights = np.append(weights[~is_bigram], 0)

    def terms(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the combined log-likelihood contribution of each trigram and its leading bigram."""
        bigram_keys = _hash_ngrams(*trigrams[:2])
        bigram_weights = self._pair_weights[self._pairs.get_indexer(bigram_keys)]
        return (
            bigram_weights
            + self._weights[
                self._trigrams.get_indexer(_hash_ngrams(bigram_keys, trigrams[2]))
            ]
        )


def _score_trigram_requests(requests: pa.Table, weights: pa.Table) -> pa.Table:
    """Return each request block's contribution to the `log_likelihood` of each of its texts."""
    shard_weights = _ShardWeights(weights)
    responses = []
    for blocks in [
        pa.table(batch)
        for batch in slice_batches(requests.to_batches(), column="block")
    ] or [requests]:
        sums = segment_sums(
            shard_weights.terms(decode_blocks(blocks, 3)),
            lengths_to_offsets(pc.list_flatten(blocks["trigrams"]).to_numpy()),
        )
        block_offsets = lengths_to_offsets(
            pc.list_value_length(blocks["rows"]).to_numpy()
        )
        response = blocks.select(["asker", "row_keys", "rows"])
        responses.append(
            response.append_column(
                "log_likelihood", _to_list_array(block_offsets, sums)
            )
        )
    return pa.concat_tables(responses)


def _sum_log_likelihoods(responses: pa.Table) -> pa.Table:
    partial_sums = pa.table(
        {name: pc.list_flatten(responses[name]) for name in ("rows", "log_likelihood")}
    )
    sums = partial_sums.group_by("rows", use_threads=False).aggregate(
        [("log_likelihood", "sum")]
    )
    row_keys = pc.list_flatten(responses["row_keys"]).take(sums["rows"])
    return pa.table({"row_key": row_keys, "log_likelihood": sums["log_likelihood_sum"]})
