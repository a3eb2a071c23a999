"""Remove lines whose template recurs across documents, using a fixed-depth parse tree (He et al. 2017)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_size,
    bool_and,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    exists,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from wickwork.llm.columns import pack_columns, unpack_columns, row_key
from wickwork.operators.joins import salted_join
from wickwork.sources.scratch import Store, materialize, workspace

WILDCARD = "<*>"

# Tokens treated as variables regardless of context: numbers, dates, IDs, email addresses and URLs.
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"
_LETTER_PATTERN = r"\p{L}"


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 3,
    similarity: float = 0.6,
    min_tokens: int = 3,
    passage_tokens: int = 50,
    short_line_documents: int = 20,
    passage_documents: int = 2,
) -> DataFrame:
    """Remove recurring lines from `text`, adding `n_lines_dropped` and the removed lines' `templates`.

    Lines are tokenised into words, and tokens containing a digit, `@` or `://` are masked as `<*>`. The parse tree
    groups lines into leaves by token count and first `depth` tokens. A token's support is the number of lines in
    the leaf with that token at the same position. A line's template retains the top `similarity` fraction of its
    tokens by support, plus any with at least half the cutoff support; the rest become wildcards. A line that
    matches the leaf's most frequent template on that fraction of its tokens is merged into it. All-wildcard
    templates only match identical lines.

    A line or run of lines is removed if its template sequence occurs in at least `min_documents` documents. Lines
    shorter than `min_tokens` tokens match by chance more often, so they must also reach `short_line_documents`.
    Numeric-only lines and short lines without letters are only removed as part of a recurring run. Blank lines are
    preserved and do not interrupt runs. A passage (a line or run of at least `passage_tokens` tokens) only needs to
    occur in `passage_documents` documents, and is retained in the first.

    One copy of duplicated content is retained: the document with the lowest ID for a template keeps the matching
    lines if all such lines total at least `passage_tokens` tokens, or if it would otherwise have no letters left.
    Lines are delimited by `\\n`, and retained lines are unchanged.

    Null text stays null, and a text with all lines removed becomes empty. Null IDs sort last. Duplicate rows count
    as one document and get the same result. Other columns are preserved unless their names collide with an output
    column.
    """
    if not 0 < similarity <= 1 or depth < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and depth must be 1 or more"
        )
    min_support = min(min_documents, passage_documents)
    run_lengths = [min_tokens, passage_tokens]
    n_tokens = col("tokens")
    required_documents = (
        when(n_tokens >= passage_tokens, min_support)
        .when(col("worded") & (n_tokens >= min_tokens), min_documents)
        .when(col("worded"), max(min_documents, short_line_documents))
    )
    lines = _explode_lines(docs, depth)
    with workspace(docs.sparkSession, "line-templates") as store:
        leaf_counts = lines.groupBy("leaf").agg(count("*").alias("leaf_lines"))
        frequent_leaves = store(leaf_counts.filter(col("leaf_lines") >= min_support))
        masked = salted_join(
            lines, frequent_leaves, ["leaf"], "leaf_lines", "row_key"
        ).withColumns(
            {
                "verbatim": xxhash64("line"),
                "lettered": col("line").rlike(_LETTER_PATTERN),
                "line": _mask_variable_tokens("line"),
            }
        )
        candidates = store(masked.withColumn("form", xxhash64("line")))
        templates = _merged(
            _infer_templates(candidates, similarity, store), similarity, store
        )
        shared_lines = store(
            _find_shared_lines(candidates, templates, min_support, min_tokens, store)
        )
        spans = store(
            _build_spans(shared_lines, run_lengths)
            .withColumn("needed", required_documents)
            .dropna(subset="needed")
        )
        removals = materialize(
            _cuts(shared_lines, _find_recurring_spans(spans, store), min_documents),
            "line-cuts",
        )
    marked_docs = pack_columns(docs, row_key(), "text").join(
        removals.hint("shuffle_hash"), "row_key", "left"
    )
    return unpack_columns(
        _remove_marked_lines(marked_docs, passage_tokens),
        "text",
        "n_lines_dropped",
        "templates",
    )


def _split_normalized_lines(text_col: str) -> Column:
    """Split text into lines with single spaces between tokens. Most texts skip the regex replacement."""
    needs_normalizing = greatest(
        *(col(text_col).contains(whitespace) for whitespace in ("  ", *"\t\v\f\r"))
    )
    normalized = regexp_replace(text_col, r"[\t\x0B\f\r ]{2,}|[\t\x0B\f\r]", " ")
    return split(when(needs_normalizing, normalized).otherwise(col(text_col)), "\n")


def _token_count(line: Column) -> Column:
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return n_spaces + (line != "").cast("int")


def _mask_variable_tokens(tokens: Column | str) -> Column:
    return regexp_replace(tokens, _VARIABLE_TOKEN_PATTERN, WILDCARD)


def _explode_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with its `rank` among non-blank lines and its parse tree `leaf`."""
    numbered = transform(
        _split_normalized_lines("text"),
        lambda line, index: struct(index.alias("no"), trim(line).alias("line")),
    )
    non_blank = F.filter(numbered, lambda entry: entry["line"] != "")
    exploded = docs.select(row_key(), "doc_id", "text").select(
        "row_key", "doc_id", posexplode(non_blank).alias("rank", "entry")
    )
    lines = exploded.select(
        "row_key", "doc_id", "rank", col("entry.no").alias("line_no"), "entry.line"
    )
    leaf = xxhash64(
        "n_tokens", _mask_variable_tokens(substring_index("line", " ", depth))
    )
    return lines.withColumn("n_tokens", _token_count(col("line"))).withColumn(
        "leaf", leaf
    )


def _infer_templates(
    candidates: DataFrame, similarity: float, store: Store
) -> DataFrame:
    """Infer the `template` of each distinct line from the positional token frequencies in its leaf."""
    distinct_lines = store(
        candidates.groupBy("leaf", "form", "line").agg(count("*").alias("uses"))
    )
    tokens = distinct_lines.select(
        "leaf", "form", "uses", posexplode(split("line", " ")).alias("place", "token")
    )
    keyed_tokens = tokens.select(
        "form", "uses", "place", xxhash64("leaf", "place", "token").alias("cell")
    )
    token_counts = keyed_tokens.groupBy("cell").agg(
        F.sum("uses").alias("support"), count("*").alias("forms")
    )
    token_supports = salted_join(
        keyed_tokens,
        store(token_counts.filter(col("forms") > 1)),
        ["cell"],
        "forms",
        "form",
        "left",
    )
    position_support = struct("place", coalesce("support", "uses").alias("support"))
    line_supports = token_supports.groupBy("form").agg(
        sort_array(collect_list(position_support))["support"].alias("supports")
    )

    cutoff_rank = ceil(size("supports") * similarity).cast("int")
    with_cutoff = line_supports.withColumn(
        "backbone", element_at(sort_array("supports", asc=False), cutoff_rank)
    )
    template_tokens = zip_with(
        split("line", " "),
        "supports",
        lambda token, support: when(2 * support >= col("backbone"), token).otherwise(
            WILDCARD
        ),
    )
    joined = distinct_lines.join(with_cutoff.hint("merge"), "form")
    return store(
        joined.select(
            *distinct_lines.columns, array_join(template_tokens, " ").alias("template")
        )
    )


def _merged(templates: DataFrame, similarity: float, store: Store) -> DataFrame:
    """Add `template_id`, merging sufficiently similar lines into their leaf's most frequent template."""
    template_counts = templates.groupBy("leaf", "template").agg(
        F.sum("uses").alias("uses"), count("*").alias("forms")
    )
    most_frequent = F.max(struct("uses", "template"))["template"].alias("leader")
    top_templates = store(
        template_counts.groupBy("leaf").agg(
            most_frequent, F.sum("forms").alias("forms")
        )
    )
    matching_tokens = zip_with(
        split("line", " "),
        split("leader", " "),
        lambda token, other: when(token == other, token),
    )
    compared = salted_join(
        templates, top_templates, ["leaf"], "forms", "form"
    ).withColumn("agreed", matching_tokens)
    is_similar = size(array_compact("agreed")) >= size("agreed") * similarity
    template_id = xxhash64(when(is_similar, col("leader")).otherwise(col("template")))
    template = when(is_similar, array_join("agreed", " ", WILDCARD)).otherwise(
        col("template")
    )
    return store(
        compared.select(
            "form", "uses", template_id.alias("template_id"), template.alias("template")
        )
    )


def _find_shared_lines(
    candidates: DataFrame,
    templates: DataFrame,
    min_support: int,
    min_tokens: int,
    store: Store,
) -> DataFrame:
    """Return lines whose template occurs at least `min_support` times. `worded` flags those removable on their own."""
    template_counts = templates.groupBy("template_id").agg(
        F.sum("uses").alias("lines"), count("*").alias("forms")
    )
    frequent_ids = store(template_counts.filter(col("lines") >= min_support))
    frequent_templates = store(
        salted_join(
            templates, frequent_ids, ["template_id"], "forms", "form", "left_semi"
        )
    )
    has_literal = btrim("template", lit(f"{WILDCARD} ")) != ""
    return (
        salted_join(
            candidates.drop("line"), frequent_templates, ["form"], "uses", "row_key"
        )
        .select(
            "row_key",
            "doc_id",
            "rank",
            "line_no",
            "n_tokens",
            "template",
            when(has_literal, col("template_id"))
            .otherwise(col("verbatim"))
            .alias("template_id"),
            (col("lettered") | (has_literal & (col("n_tokens") >= min_tokens))).alias(
                "worded"
            ),
        )
        .distinct()
    )


def _build_spans(shared_lines: DataFrame, run_lengths: list[int]) -> DataFrame:
    """Build spans for each line and the shortest runs starting or ending there that reach each of `run_lengths`.

    Lengths are in tokens. Any longer run shared by two documents is fully covered by shared spans of this kind.
    """
    doc_window = Window.partitionBy("row_key").orderBy("rank")
    end_offset = F.sum("n_tokens").over(doc_window)
    with_offsets = shared_lines.withColumns(
        {
            "run": col("rank") - row_number().over(doc_window),
            "start": end_offset - col("n_tokens"),
            "end": end_offset,
        }
    )
    run_window = Window.partitionBy("row_key", "run")
    line = struct("line_no", "n_tokens", "template_id", "worded")

    def count_tokens(lines: Column) -> Column:
        return aggregate(
            lines["n_tokens"], lit(0), lambda acc, n_tokens: acc + n_tokens
        )

    runs = [array(line)]
    for length in (length for length in run_lengths if length > 1):
        for frame in run_window.orderBy("start").rangeBetween(
            0, length - 1
        ), run_window.orderBy("end").rangeBetween(1 - length, 0):
            runs.append(
                when(
                    F.sum("n_tokens").over(frame) >= length,
                    collect_list(line).over(frame),
                )
            )
    with_runs = with_offsets.select("row_key", "doc_id", array(*runs).alias("runs"))
    return with_runs.withColumn(
        "lines", explode(array_distinct(array_compact("runs")))
    ).select(
        "row_key",
        "doc_id",
        xxhash64("lines.template_id").alias("span"),
        col("lines.line_no").alias("line_nos"),
        count_tokens(col("lines")).alias("tokens"),
        array_max("lines.worded").alias("worded"),
    )


def _find_recurring_spans(spans: DataFrame, store: Store) -> DataFrame:
    """Return spans whose `documents` count reaches `needed`, with the row key of the `first` such document."""
    span_documents = spans.groupBy("span", "doc_id", "row_key").agg(
        count("*").alias("uses"), F.min("needed").alias("least")
    )
    span_counts = span_documents.groupBy("span").agg(
        count("*").alias("documents"),
        F.sum("uses").alias("uses"),
        F.min("least").alias("least"),
        F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias(
            "first"
        ),
    )
    frequent_spans = store(span_counts.filter(col("documents") >= col("least")))
    return salted_join(spans, frequent_spans, ["span"], "uses", "row_key")


def _cuts(
    shared_lines: DataFrame, recurring_spans: DataFrame, min_documents: int
) -> DataFrame:
    """Collect each document's recurring lines in order. `own` flags lines whose spans all first occur there."""
    covered_lines = (
        recurring_spans.withColumn("line_no", explode("line_nos"))
        .groupBy("row_key", "line_no")
        .agg(
            bool_and(col("first") == col("row_key")).alias("own"),
            F.max("documents").alias("documents"),
        )
    )
    # Keep a line that only recurs within a passage in its first document, even if adjacent lines are removed.
    covered_lines = covered_lines.filter(
        ~col("own") | (col("documents") >= min_documents)
    )
    return (
        shared_lines.join(covered_lines.hint("shuffle_hash"), ["row_key", "line_no"])
        .groupBy("row_key")
        .agg(
            sort_array(
                collect_set(struct("line_no", "n_tokens", "own", "template"))
            ).alias("cuts")
        )
    )


def _remove_marked_lines(marked_docs: DataFrame, passage_tokens: int) -> DataFrame:
    retained_line_nos = array_except(
        sequence(lit(0), size("lines") - 1), col("cuts.line_no")
    )
    canonical_tokens = aggregate(
        "cuts",
        lit(0),
        lambda acc, line: acc + line["n_tokens"] * line["own"].cast("int"),
    )
    has_other_content = exists(
        retained_line_nos, lambda line_no: get("lines", line_no).rlike(_LETTER_PATTERN)
    )
    keep_canonical = (canonical_tokens > 0) & (
        (canonical_tokens >= passage_tokens) | ~has_other_content
    )
    removals = when(
        keep_canonical, F.filter("cuts", lambda line: ~line["own"])
    ).otherwise(col("cuts"))
    with_lines = marked_docs.withColumn("lines", split("text", "\n"))
    with_lines = with_lines.withColumn("cuts", when(col("cuts").isNotNull(), removals))

    cleaned_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    return with_lines.withColumns(
        {
            "text": coalesce(cleaned_text, "text"),
            "n_lines_dropped": coalesce(array_size("cuts"), lit(0)).cast("long"),
            "templates": coalesce(array_distinct("cuts.template"), array()),
        }
    )
