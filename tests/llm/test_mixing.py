"""Tests that source mixing meets its targets with exponentially tilted sampling rates and deterministic rounding."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tests.comparison import collect_rows
from tests.llm.corpus import documents, make_edge_case_documents, table
from wickwork.llm import queries
from wickwork.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(
    sizes: list[int], weights: list[int], budget: Fraction, max_copies: int
) -> list[Fraction]:
    targets = [budget * sum(sizes) * weight / sum(weights) for weight in weights]
    while excess := sum(
        max(target - max_copies * size, 0) for target, size in zip(targets, sizes)
    ):
        targets = [
            min(target, max_copies * size) for target, size in zip(targets, sizes)
        ]
        uncapped_weights = [
            weight * (target < max_copies * size)
            for weight, target, size in zip(weights, targets, sizes)
        ]
        targets = [
            target + excess * weight / sum(uncapped_weights)
            for target, weight in zip(targets, uncapped_weights)
        ]
    return targets


def test_source_mix_query_allocates_budget_by_weight_and_meets_targets(
    spark, sample_dir
):
    plan = queries.source_mix(spark, sample_dir).toPandas()
    sources = plan.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    assert list(sources.source_size) == list(sources["size"])
    assert list(sources.target) == pytest.approx(
        reference_targets(list(sources["size"]), weights, Fraction(3, 2), 2)
    )
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.03)
    assert (plan.taken == plan.copies * plan["size"]).all() and plan.copies.max() == 2


def test_rates_are_tilted_by_size_and_rounded_deterministically_under_skew(spark):
    rng = Random(0)
    sizes = {
        "hot": [20] * 2_000 + [5] * 1_000,
        "up": [rng.randint(1, 300) for _ in range(200)],
        "unweighted": [9],
    }
    texts = [
        (source, "word " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    docs = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(texts)],
        "doc_id long, source string, text string",
    )
    weights = table(
        spark, [("hot", 1.0), ("up", 2.0), ("up", 1.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    plan_df = plan_mix(docs, weights, budget=1.4, max_copies=3)

    plan = plan_df.toPandas()
    assert ((plan.copies - plan.rate).abs() < 1).all() and plan[
        plan.source == "unweighted"
    ].copies.sum() == 0
    for source, share in {"hot": 0.25, "up": 0.75}.items():
        rows = plan[plan.source == source]
        assert rows.target.max() == pytest.approx(1.4 * share * plan["size"].sum())
        assert (rows.rate * rows["size"]).sum() == pytest.approx(
            rows.target.max(), rel=1e-4
        )
        assert rows.taken.sum() == pytest.approx(rows.target.max(), rel=0.01)
        uncapped = rows[rows.rate < 3]
        assert np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-12
    repartitioned_plan_df = plan_mix(
        docs.repartition(5, "text"), weights, budget=1.4, max_copies=3
    )
    assert collect_rows(repartitioned_plan_df, "doc_id", "copies") == collect_rows(
        plan_df, "doc_id", "copies"
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(source,) for source in ["b", None, "é", "B", "", "b", "😀"]],
        "source string",
    )
    assert dict(collect_rows(assign_cyclic_weights(docs, [5, 2, 1]))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        "😀": 2,
        None: 1,
    }


def test_oversized_budget_duplicates_every_edge_case_row_with_words(spark):
    docs = make_edge_case_documents(spark)
    mixed = mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1]), budget=9)
    assert mixed.columns == docs.columns
    expected = [
        (doc_id, copy, "mine")
        for doc_id in (4, 5, 5, 6, 6, 7, None, None)
        for copy in (1, 2)
    ]
    assert sorted(collect_rows(mixed, "doc_id", "copy", "size"), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_empty_plan(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []
