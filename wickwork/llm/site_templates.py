"""Main text extraction for web pages, by removing DOM subtrees that recur across a host's pages."""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, length, lit, when

from wickwork.llm.columns import sanitize_text
from wickwork.llm.html_tree import BLOCK_TAGS, parse
from wickwork.llm.page_text import main_text
from wickwork.llm.url_filter import url_host
from wickwork.operators.joins import lookup_join
from wickwork.sources.scratch import materialize, workspace


def site_templates(
    pages: DataFrame, thresholds: Sequence[tuple[int, float]] = ((3, 0.3), (20, 0.01))
) -> DataFrame:
    """Return recurring `subtree` hashes per `host`, with the count (`pages`) and `share` of pages containing them.

    A subtree must meet both limits of any (min pages, min share) pair in `thresholds`. The defaults cover the
    static layout of a small site and the rotating menus and ads of a large one. The lowest share bounds the
    subtrees per host: at 1%, to as many as 100 average pages contain. Only block elements are counted, so
    recurring inline content, such as a bold phrase, is not removed from its sentence.
    """
    pages_with_host = pages.select(
        url_host("url").alias("host"), sanitize_text("html")
    ).filter(col("host") != "")
    page_hashes = pages_with_host.mapInArrow(
        _hash_subtrees, "host string, subtrees array<long>"
    )
    counts = (
        page_hashes.select("host", explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    with workspace(pages.sparkSession, "site-templates") as store:
        host_counts = store(
            pages_with_host.groupBy("host").agg(count("*").alias("host_pages"))
        )
        candidates = counts.filter(
            col("count") >= min(min_pages for min_pages, _ in thresholds)
        )
        shares = lookup_join(
            candidates, host_counts, ["host"], load="host_pages"
        ).select(
            "host",
            "subtree",
            col("count").alias("pages"),
            (col("count") / col("host_pages")).alias("share"),
        )
        is_template = reduce(
            or_,
            (
                (col("pages") >= min_pages) & (col("share") >= min_share)
                for min_pages, min_share in thresholds
            ),
        )
        return materialize(shares.filter(is_template), "site-templates")


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    article_min_pages: int = 5,
    article_min_share: float = 0.8,
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text`, `n_chars` and removed subtree count (`n_template_subtrees`).

    The host's `templates`, computed by `site_templates` by default, are removed first. Articles quote and repeat
    each other, so a subtree inside article markup or among the page's own paragraphs is only removed if it meets
    both `article_min_pages` and `article_min_share`. A page that would end up empty is treated as a duplicate of
    other pages and keeps its recurring subtrees.

    Heuristics then remove boilerplate that frequency counts miss, because the host is small or the content changes
    on every page: elements marked up as menus, ads, comments and similar, and anything outside the article markup.
    On pages without article markup, they remove link blocks and anything outside the element that contains the
    top heading and most of the text.

    Character references are decoded, whitespace is collapsed within each block, and blocks are separated by a
    blank line. Null HTML yields empty text. Pages without a host have no templates. Every row counts as a page
    and produces a result, even if its ID is null or duplicated. Other columns are ignored.
    """
    templates = site_templates(pages) if templates is None else templates
    is_sitewide = (col("pages") >= article_min_pages) & (
        col("share") >= article_min_share
    )
    host_templates = templates.groupBy("host").agg(
        collect_list("subtree").alias("common"),
        collect_list(when(is_sitewide, col("subtree"))).alias("constant"),
        F.max(col("pages") / col("share")).alias("host_pages"),
    )
    pages_with_host = pages.select(
        "page_id", "url", url_host("url").alias("host"), sanitize_text("html")
    )
    joined = lookup_join(
        pages_with_host,
        materialize(host_templates, "host-templates"),
        ["host"],
        "left",
        load="host_pages",
    )
    schema = pages_with_host.select(
        "page_id", "url", lit("").alias("text"), lit(0).cast("long").alias("deleted")
    ).schema
    return joined.mapInArrow(_extract, schema).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        col("deleted").alias("n_template_subtrees"),
    )


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            list({e.digest for e in parse(html.as_py())[1] if e.tag in BLOCK_TAGS})
            for html in batch["html"]
        ]
        yield pa.record_batch(
            {"host": batch["host"], "subtrees": pa.array(hashes, pa.list_(pa.int64()))}
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def as_set(hashes: pa.ListScalar) -> set[int]:
        return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()

    for batch in batches:
        results = [
            main_text(html.as_py(), as_set(template_hashes), as_set(sitewide_hashes))
            for html, template_hashes, sitewide_hashes in zip(
                batch["html"], batch["common"], batch["constant"]
            )
        ]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array([text for text, _ in results], pa.string()),
                "deleted": pa.array(
                    [n_deleted for _, n_deleted in results], pa.int64()
                ),
            }
        )
