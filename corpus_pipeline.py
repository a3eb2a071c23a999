"""Build a training mix from raw documents: quality filter, line dedup, near-duplicate removal, decontamination, mixing.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages but the last
return only the columns of `documents`. Null ids, texts, languages and sources, duplicate rows and empty tables
are handled as documented by each stage's operator.

To write the mix to a new directory: `spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wickwork.llm.decontamination import decontaminate
from wickwork.llm.jaccard import SimilarityConfig, drop_near_duplicates
from wickwork.llm.line_templates import drop_template_lines
from wickwork.llm.mixing import assign_cyclic_weights, mix_sources
from wickwork.llm.perplexity import keep_fluent, select_trusted_documents
from wickwork.llm.queries import MAX_COPIES, MIX_BUDGET, SOURCE_WEIGHTS
from wickwork.session import build_session
from wickwork.sources.dataset import Dataset
from wickwork.sources.scratch import Store, materialize, workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_perplexity(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no words, or with high perplexity under a model fit on those labelled good in `sf_dir`."""
    dataset = Dataset(spark, sf_dir)
    return keep_fluent(
        docs.select(DOCUMENT_COLUMNS),
        select_trusted_documents(dataset.table("documents"), dataset.table("labels")),
    )


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines found in at least five documents. Rarer shared passages are removed after near-duplicate removal."""
    return _remove_template_lines(docs, passage_documents=5)


def _remove_template_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Remove recurring lines, recompute `n_chars`, and drop documents that the removal leaves without words."""
    cleaned_df = drop_template_lines(docs.select(DOCUMENT_COLUMNS), **options)
    has_dropped_lines = col("n_lines_dropped") > 0
    n_chars = when(has_dropped_lines, length("text")).otherwise(col("n_chars"))
    filtered_df = cleaned_df.filter(~has_dropped_lines | col("text").rlike(r"\S"))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity of 5-word shingles (keeping the lowest id), then passages.

    Deduplicating passages first would reduce a near-duplicate to its changed lines, so it would not match its original.
    """
    deduplicated_df = drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SimilarityConfig(words=5, percent=80)
    )
    return _remove_template_lines(materialize(deduplicated_df, "distinct-documents"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`, verbatim or re-parameterised."""
    return decontaminate(
        docs.select(DOCUMENT_COLUMNS), Dataset(spark, sf_dir).table("benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, adding a `copy` number to each row."""
    return mix_sources(
        docs.select(DOCUMENT_COLUMNS),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_COPIES,
    )


STAGES = [
    ("quality_classifier", filter_by_perplexity),
    ("line_dedup", remove_template_lines),
    ("jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""

    def run_stages(stages: list, store: Store) -> DataFrame:
        *upstream_stages, (_, stage) = stages
        # A stage's input is retained only until its output is materialized.
        with workspace(spark, "corpus-stage") as store_input:
            docs = (
                run_stages(upstream_stages, store_input)
                if upstream_stages
                else Dataset(spark, sf_dir).table("documents")
            )
            return store(stage(spark, docs, sf_dir))

    return run_stages(STAGES, lambda mixed_df: materialize(mixed_df, "corpus"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
