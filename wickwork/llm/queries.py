"""Named queries that run the corpus operators on a directory of tables with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from wickwork.llm.decontamination import find_contamination
from wickwork.llm.jaccard import SimilarityConfig, find_jaccard_components
from wickwork.llm.line_quality import bootstrap_line_model, evaluate_quality
from wickwork.llm.line_templates import drop_template_lines
from wickwork.llm.mixing import assign_cyclic_weights, plan_mix
from wickwork.llm.perplexity import score_quality, select_trusted_documents
from wickwork.llm.pii import bootstrap_tagger, find_pii
from wickwork.llm.pii_patterns import KINDS
from wickwork.llm.site_templates import extract_main_text
from wickwork.llm.toxicity import DEFAULT_THRESHOLD, flag_toxic
from wickwork.llm.url_filter import apply_url_rules, create_rules_table
from wickwork.sources.dataset import Dataset

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# DuckDB SQL equivalent of `near_duplicate_components`, for small tables.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda start: array_to_string(words[start:start + 2], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to connected components, linking pairs with Jaccard similarity >= 90% on 3-word shingles."""
    return find_jaccard_components(
        Dataset(spark, sf_dir).table("documents"), SimilarityConfig(words=3, percent=90)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the benchmark items found in it, verbatim or with other numbers, names and units."""
    dataset = Dataset(spark, sf_dir)
    return find_contamination(
        dataset.table("documents"), dataset.table("benchmark")
    ).drop("row_key")


def texts_without_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    return drop_template_lines(
        Dataset(spark, sf_dir).table("documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allocate a word budget of 150% of the corpus across documents, cycling source weights through 5, 2 and 1."""
    docs = Dataset(spark, sf_dir).table("documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 20% of the documents for evaluation."""
    dataset = Dataset(spark, sf_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return flag_toxic(
        dataset.table("documents"), dataset.table("labels").filter(~held_out)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the regex matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = Dataset(spark, sf_dir).table("documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_pii(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(count_spans(pattern_spans, kind) for kind in KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the rule for its URL, falling back to the rules for its aliases."""
    return apply_url_rules(
        Dataset(spark, sf_dir).table("pages"), create_rules_table(spark, URL_RULES)
    )


def line_quality_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its boilerplate lines, and whether it is kept."""
    dataset = Dataset(spark, sf_dir)
    docs = dataset.table("documents")
    return evaluate_quality(
        docs, bootstrap_line_model(docs, dataset.table("labels"))
    ).drop("row_key")


def perplexity_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and whether it is kept, using a model of documents labelled high quality."""
    dataset = Dataset(spark, sf_dir)
    docs = dataset.table("documents")
    return score_quality(
        docs, select_trusted_documents(docs, dataset.table("labels"))
    ).drop("row_key")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with the site template removed."""
    return extract_main_text(Dataset(spark, sf_dir).table("pages"))
