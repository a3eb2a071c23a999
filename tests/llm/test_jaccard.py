"""Tests that the Jaccard join finds the same connected components as a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_rows, collect_values
from tests.llm.corpus import (
    collect_values_by_id,
    documents,
    make_edge_case_documents,
    generate_prose,
    table,
    words_of,
)
from wickwork.llm import queries
from wickwork.llm.components import find_component_roots
from wickwork.llm.jaccard import (
    SimilarityConfig,
    build_bitmaps,
    drop_near_duplicates,
    find_jaccard_components,
    compute_part_keys,
)
from wickwork.sources.scratch import workspace


def brute_force_components(
    texts: list[str], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets, shingle_size = [], similarity.words
    for words in map(words_of, texts):
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    roots = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= similarity.percent * len(left | right):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles), root)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def make_near_duplicates(rng: Random, words: list[str], n_copies: int) -> list[str]:
    texts = []
    for _ in range(n_copies):
        variant = list(words)
        for _ in range(rng.randint(0, 1 + len(words) // 30)):
            pos = rng.randrange(len(variant) + 1)
            variant[pos : pos + rng.randint(0, 2)] = [
                f"new{rng.randrange(1000)}"
            ] * rng.randint(0, 1)
        texts.append(" ".join(variant))
    return texts


@pytest.mark.parametrize(
    "similarity, block_sets",
    [(SimilarityConfig(3, 90), 512), (SimilarityConfig(5, 80), 4)],
)
def test_components_match_brute_force_across_block_sizes(spark, similarity, block_sets):
    rng = Random(1)
    chain_words = words_of(generate_prose(0, 400))
    texts = [" ".join(chain_words[i : i + 100]) for i in range(0, 120, 4)]
    for seed, n_words in enumerate(
        [1, 2, 3, 5, 9, 14, 20, 29, 43, 62, 95, 140, 700], 1
    ):
        texts += make_near_duplicates(
            rng, words_of(generate_prose(seed, n_words)), 90 if n_words == 95 else 12
        )
    rng.shuffle(texts)
    assert_rows_equal(
        find_jaccard_components(documents(spark, texts), similarity, block_sets),
        brute_force_components(texts, similarity),
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(10)]
    texts = [
        " ".join(words),
        "\n".join(words[:9]).upper(),
        " ".join(words[2:]),
        "École",
        "école",
    ]
    assert collect_values_by_id(
        find_jaccard_components(documents(spark, texts), SimilarityConfig(1, 90)),
        "component_id",
    ) == [0, 0, 2, 3, 4]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_sets_at_threshold_share_part_key_and_pass_bitmap_filter(percent):
    rng = np.random.default_rng(0)
    similarity = SimilarityConfig(1, percent)
    for overlap in [*range(1, 150), 1_000, 5_000]:
        max_difference = similarity.max_difference(overlap)
        union = rng.integers(2**64, size=overlap + max_difference, dtype=np.uint64)
        for n_left_only in (0, max_difference // 2):
            left = np.sort(union[: n_left_only + overlap])
            right = np.sort(union[n_left_only:])
            assert np.intersect1d(
                compute_part_keys(left, similarity),
                compute_part_keys(right, similarity),
            ).size
            assert (
                np.bitwise_count(np.bitwise_xor(*build_bitmaps([left, right]))).sum()
                <= max_difference
            )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL).fetchall()
    assert_rows_equal(queries.near_duplicate_components(spark, sample_dir), expected)


def test_edge_case_rows_are_unlinked_and_deduplicated_by_id(spark):
    docs = make_edge_case_documents(spark)
    actual = collect_rows(find_jaccard_components(docs))
    assert len(actual) == docs.count() and all(
        doc_id == component_id for doc_id, _, component_id in actual
    )
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3), (7, 1, 7)} <= set(actual)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_values(deduplicated_df, "doc_id") == [
        None,
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]


def test_empty_table_has_no_components(spark):
    assert find_jaccard_components(documents(spark, [])).collect() == []


def test_finds_component_roots_in_long_chains_and_large_star_graphs(spark):
    chain = Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 400)),
        (900, 900),
        (None, 901),
    ]
    with workspace(spark, "test") as store:
        roots = dict(
            collect_rows(
                find_component_roots(table(spark, edges, "a long, b long"), store)
            )
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
