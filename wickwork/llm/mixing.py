"""Mix sources to target weights by entropy balancing (Hainmueller 2012), using only DataFrame operations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wickwork.llm.columns import (
    pack_columns,
    null_safe_key,
    unpack_columns,
    row_key,
    word_count,
)
from wickwork.operators.joins import lookup_join
from wickwork.sources.scratch import Store, materialize, workspace

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
CLASSES_PER_DOUBLING = 8
DOCUMENTS_PER_BUCKET = 200

_CLASS_KEYS = ["source_key", "size_class", "whole_copies"]


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    order = asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(
        partitioned.withColumn("part", spark_partition_id()), "sources"
    )
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = sources.groupBy("part").count().withColumn("before", offset)
    global_index = (
        col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = get(
        lit([float(weight) for weight in cycle]),
        (global_index % len(cycle)).cast("int"),
    )
    return sources.join(broadcast(partition_offsets), "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute the sampling rate and number of copies for each document.

    Returns `doc_id`, `size` (in words), `source_size`, `target`, `taken` (words sampled), `source`, `rate` and `copies`.

    `budget` times the total word count is allocated across sources in proportion to `weights` (`source`, `weight`).
    Each target is capped at `max_copies` times the source's size, and the excess is redistributed by weight. The
    rates that meet the targets with minimum relative entropy to sampling every document once are
    `min(max_copies, exp(tilt * size))`, with one tilt per source. Each rate is then rounded up or down to keep the
    source close to its target.

    Null text has size 0, and documents of size 0 are never sampled. Null is treated as a separate source. Sources
    without a positive weight are not sampled, and multiple weights for a source are summed. Every row counts as a
    document, even with a null or duplicate ID, and other columns are ignored. The result is deterministic
    regardless of row order or partitioning.
    """
    plan = _build_plan(
        docs.select("doc_id", "source", *_size_columns()), weights, budget, max_copies
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Resample documents according to `plan_mix`, preserving all columns and adding a one-based `copy` number."""
    plan = _build_plan(
        pack_columns(docs, *_size_columns()), weights, budget, max_copies
    ).filter(col("copies") > 0)
    return unpack_columns(
        plan.withColumn("copy", explode(sequence(lit(1), "copies"))), "copy"
    )


def _build_plan(
    sized_docs: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget can't be negative, and max_copies must be 1 or more"
        )
    with workspace(sized_docs.sparkSession, "mixing") as store:
        size_counts = store(
            sized_docs.groupBy("source_key", "size").agg(count("*").alias("documents"))
        )
        sources = _solve_tilts(
            size_counts,
            _allocate_targets(size_counts, weights, budget, max_copies, store),
            max_copies,
            store,
        )
        # Round to single precision: the tilt's last digits depend on summation order and shouldn't affect the rates.
        tilt = col("tilt").cast("float").cast("double")
        sources = materialize(
            sources.select("source_key", "source_size", "target", tilt), "mix-sources"
        )
        size_classes = materialize(
            _allocate_extra_copies(
                _with_sampling_rates(size_counts, sources, max_copies)
            ),
            "mix-classes",
        )
    return _assign_copies(
        lookup_join(
            _with_sampling_rates(sized_docs, sources, max_copies),
            size_classes,
            _CLASS_KEYS,
            "left",
        )
    )


def _size_columns() -> list[Column]:
    return [row_key(), _source_key(), word_count("text").alias("size")]


def _source_key() -> Column:
    return null_safe_key("source").alias("source_key")


def _allocate_targets(
    size_counts: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    store: Store,
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = size_counts.groupBy("source_key").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    sources = store(
        source_sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )

    capacity = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        allocation = col("weight") * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(allocation >= capacity, capacity).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(
                remaining_budget, F.sum(when(allocation < capacity, col("weight")))
            )
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source_key", "source_size", least(allocation, capacity).alias("target")
            )
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    size_counts: DataFrame, targets: DataFrame, max_copies: int, store: Store
) -> DataFrame:
    """Solve for each source's tilt with Newton's method on the dual, whose gradient is expected minus target words.

    Each iteration is one aggregation over the size histogram. The Hessian is diagonal because each document has
    one source. Capped rates add no curvature, so a step that would leave the bracket falls back to bisection.
    """
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    max_tilt = math.log(max_copies) + 1
    initial_tilt = (
        when(target == 0, -math.inf)
        .when(target >= col("source_size") * max_copies, max_tilt)
        .otherwise(0.0)
    )
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": lit(-math.inf), "high": lit(max_tilt)}
    )

    rate = _sampling_rate(max_copies)
    sampled_words = rate * col("size") * col("documents")
    curvature = F.sum(
        when((rate < max_copies) | (tilt <= 0), sampled_words * col("size"))
    )
    converged = F.abs(expected - target) <= TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(expected - target, col("curvature"))
    next_tilt = (
        when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        by_source = lookup_join(size_counts, state, ["source_key"]).groupBy(
            *state.columns
        )
        evaluated = store(
            by_source.agg(
                F.sum(sampled_words).alias("expected"), curvature.alias("curvature")
            )
        )
        if evaluated.filter(~converged).isEmpty():
            return evaluated
        state = evaluated.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(*state.columns)
    raise ArithmeticError(
        f"the targets were not met within {MAX_NEWTON_STEPS} Newton steps"
    )


def _with_sampling_rates(
    df: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    size_class = floor(log2(col("size") + 1) * CLASSES_PER_DOUBLING)
    return lookup_join(df, sources, ["source_key"], "left").withColumns(
        {
            "rate": _sampling_rate(max_copies),
            "whole_copies": floor(_sampling_rate(max_copies)),
            "size_class": size_class,
        }
    )


def _allocate_extra_copies(size_rates: DataFrame) -> DataFrame:
    """Compute how many `members` of each size class have their sampling rate rounded up.

    A source has at most a few hundred classes. They are processed in descending document size, carrying the
    rounding error (in words) forward so that each class compensates for the previous ones.
    """
    n_words = col("size") * col("documents")
    size_classes = size_rates.groupBy(*_CLASS_KEYS).agg(
        F.sum("documents").alias("members"),
        greatest(F.sum(n_words) / F.sum("documents"), lit(1.0)).alias("mean_size"),
        F.round(F.sum(n_words * (col("rate") - col("whole_copies"))), 3).alias("due"),
    )

    def allocate_to_class(acc: Column, size_class: Column) -> Column:
        word_deficit = acc["owed"] + size_class["due"]
        capacity = when(size_class["due"] > 0, size_class["members"]).otherwise(0)
        extra_copies = least(
            greatest(floor(word_deficit / size_class["mean_size"] + 0.5), lit(0)),
            capacity,
        )
        residual = word_deficit - extra_copies * size_class["mean_size"]
        return struct(
            residual.alias("owed"),
            array_append(acc["extras"], extra_copies).alias("extras"),
        )

    class_stats = struct("size_class", "whole_copies", "members", "mean_size", "due")
    by_source = size_classes.groupBy("source_key").agg(
        sort_array(collect_list(class_stats), asc=False).alias("groups")
    )
    initial_acc = struct(
        lit(0.0).alias("owed"), array().cast("array<long>").alias("extras")
    )
    allocations = by_source.withColumn(
        "extras", aggregate("groups", initial_acc, allocate_to_class)["extras"]
    )
    return allocations.select(
        "source_key", inline(arrays_zip("groups", "extras"))
    ).select(
        "source_key",
        "groups.size_class",
        "groups.whole_copies",
        "groups.members",
        "extras",
    )


def _assign_copies(doc_rates: DataFrame) -> DataFrame:
    """Assign each class's extra copies by systematic sampling in hash order, within buckets of bounded size."""
    bucketed = doc_rates.withColumn(
        "lot", pmod("row_key", ceil(col("members") / DOCUMENTS_PER_BUCKET))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_CLASS_KEYS, "lot").orderBy("row_key")
    )
    offset = pmod(xxhash64(*_CLASS_KEYS, "lot"), col("members"))
    is_rounded_up = (offset + row_number * col("extras")) % col("members") < col(
        "extras"
    )
    return bucketed.withColumn(
        "copies", col("whole_copies") + is_rounded_up.cast("long")
    )
