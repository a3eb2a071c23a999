"""Detect benchmark contamination in documents, including copies with changed numbers, names or units."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from wickwork.llm.columns import row_key, exclude_rows
from wickwork.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    estimate_size_bytes,
    lookup_join,
)
from wickwork.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
MAX_BROADCAST_HASHES = 8_000_000

# Spelled-out numbers that appear in benchmark questions.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, angle and currency: nouns with an -s plural, then symbols and other forms.
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ton tonne
    ounce pound milliliter millilitre liter litre gallon second minute hour day week month year degree dollar euro cent
""".split()
UNIT_SYMBOLS = "% ° $ € £ ¥ mm cm m km ft inch inches foot feet mg g kg oz lb lbs ml l ms h hr mph percent yen".split()
# Common sentence-initial words that must not be treated as names when capitalised.
SENTENCE_STARTERS = """
    a after an and are as at before but by each find for from he her his how i if in is it of on she so that the then
    there they this to was we what when where which who why with you
""".split()

_TOKEN_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+|[\p{L}\p{M}]++|[%°\p{Sc}]"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 4,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `contaminated`, matched `item_ids`, `coverage` and `reparameterised` per document.

    Documents and benchmark items (`item_id`, `text`) are normalised to templates: lowercase words without
    punctuation, with typed placeholders (slots) for numbers, capitalised names and units. Each document window of
    `window_size` template tokens is joined to the item windows by hash; a shorter item is a single window. Windows
    that are mostly slots are also expanded until they contain half of `window_size` in fixed (non-slot) words or
    span the whole item, so only items with no fixed words must match verbatim. Windows with different slot values
    count only if the substitution is consistent across that occurrence: each item value always maps to the same
    document value, and distinct names stay distinct.

    An item matches if its accepted windows cover `min_tokens` of its tokens, or at least 80% of a shorter item.
    `coverage` is the highest fraction covered of any matched item, and `reparameterised` is true if any match has
    changed slot values. Items with fewer than `min_item_tokens` tokens are too short to identify and never match.

    Null texts, empty texts and an empty benchmark produce no matches. Every row gets a result, even if its ID is
    null or duplicated. An item with a null ID still flags a document but isn't listed. Other columns are ignored.
    """
    matches_df = (
        _find_item_matches(docs, benchmark, window_size, min_tokens, min_item_tokens)
        .groupBy("row_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("changed").alias("changed"),
        )
    )
    return (
        docs.select("doc_id", row_key())
        .join(matches_df.hint("shuffle_hash"), "row_key", "left")
        .select(
            "doc_id",
            "row_key",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce("changed", lit(False)).alias("reparameterised"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving the columns unchanged."""
    return exclude_rows(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _placeholder(token: Column, folded: Column) -> Column:
    """Return the placeholder for a number, unit or name, or the lowercase form (`folded`) of any other token."""
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_SYMBOLS]
    is_name = (
        (token != folded) & (token != upper(token)) & ~folded.isin(SENTENCE_STARTERS)
    )
    return (
        when(((token < ":") & (token >= "0")) | folded.isin(NUMBER_WORDS), NUMBER)
        .when(folded.isin(units), UNIT)
        .when(is_name, NAME)
        .otherwise(folded)
    )


def _to_templates(rows: DataFrame) -> DataFrame:
    """Replace `text` with `template` and `slots`, which holds a typed value at each placeholder and null elsewhere."""
    tokens_df = rows.withColumn(
        "tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    lowercased_df = tokens_df.withColumn(
        "folded", transform("tokens", lambda token: lower(token))
    )
    templates_df = lowercased_df.withColumn(
        "template", zip_with("tokens", "folded", _placeholder)
    )
    slots = zip_with(
        "template",
        "folded",
        lambda kind, value: when(kind != value, concat(kind, value)),
    )
    return templates_df.withColumn("slots", slots).drop("text", "tokens", "folded")


def _windows(
    templates_df: DataFrame, widths: Column, expanded_spans: Column
) -> DataFrame:
    """Explode templates into one row per sliding window of each of `widths`, plus one per expanded span.

    Each row has a `start`, `width`, slot `values` and hash. Sliding windows that are mostly slots include their
    values in the hash; otherwise every sequence of numbers would join with every other. All remaining windows,
    including expanded (`wide`) ones, are hashed by template only.
    """
    sliding_spans = transform(widths, lambda width: _span(lit(None).cast("int"), width))
    spans_df = templates_df.select(
        "*", inline(concat(sliding_spans, expanded_spans))
    ).withColumn("wide", col("start").isNotNull())
    last_start = size("template") - col("width") + 1
    starts = when(col("wide"), array("start")).when(
        last_start > 0, sequence(lit(1), last_start)
    )
    windows_df = spans_df.withColumn("start", explode(starts)).withColumn(
        "values", array_join(_slice_window("slots"), " ")
    )
    slot_count = octet_length("values") - octet_length(replace("values", lit("<")))
    values_to_hash = when(~col("wide") & (2 * slot_count > col("width")), col("values"))
    return windows_df.withColumn(
        "window_hash", xxhash64(_slice_window("template"), values_to_hash)
    )


def _span(start: Column, width: Column) -> Column:
    return struct(start.alias("start"), width.alias("width"))


def _with_fixed_positions(templates_df: DataFrame) -> DataFrame:
    """Add `fixed`: the 1-based positions of non-slot tokens, with sentinels 0 and token count + 1 at the ends."""
    positions = array_compact(
        transform("slots", lambda slot, i: when(slot.isNull(), i + 1))
    )
    return templates_df.withColumn(
        "fixed", concat(array(lit(0)), positions, array(size("slots") + 1))
    )


def _slot_heavy_spans(
    words: int, min_slots: int, spans: Callable[..., Column]
) -> Column:
    """Build spans for each token range with `words` fixed words and at least `min_slots` slots among or around them.

    The `spans` callback receives the positions of the range's first token, first fixed word, last fixed word and
    last token.
    """

    def get_bounds(i: Column) -> list[Column]:
        before, first, last, after = (
            get("fixed", i + offset) for offset in (0, 1, words, words + 1)
        )
        return [before + 1, first, last, after - 1]

    max_index = size("fixed") - words - 2
    indices = F.filter(
        sequence(lit(0), max_index),
        lambda i: get_bounds(i)[3] - get_bounds(i)[0] + 1 >= words + min_slots,
    )
    return when(
        max_index >= 0, flatten(transform(indices, lambda i: spans(*get_bounds(i))))
    ).otherwise(array())


def _expand_windows(window_size: int, max_width: Column) -> Column:
    """Expand windows that are mostly slots to the right and to the left until they have enough fixed words."""

    def build_spans(
        range_start: Column, first: Column, last: Column, range_end: Column
    ) -> Column:
        right_spans = transform(
            sequence(range_start, first), lambda start: _span(start, last - start + 1)
        )
        left_spans = transform(
            sequence(last, range_end), lambda end: _span(first, end - first + 1)
        )
        return F.filter(
            concat(right_spans, left_spans),
            lambda span: span["width"].between(window_size + 1, max_width),
        )

    return _slot_heavy_spans(
        _min_fixed_words(window_size),
        window_size + 1 - _min_fixed_words(window_size),
        build_spans,
    )


def _item_shaped_windows(words: int, shapes: list[list[int]]) -> Column:
    """Build windows shaped like whole items with `words` fixed words. Each shape is [leading slot count, width]."""

    def build_spans(
        range_start: Column, first: Column, last: Column, range_end: Column
    ) -> Column:
        candidates = transform(
            lit(shapes), lambda shape: _span(first - shape[0], shape[1])
        )
        return F.filter(
            candidates,
            lambda span: (span["start"] >= range_start)
            & (span["start"] + span["width"] - 1).between(last, range_end),
        )

    return _slot_heavy_spans(
        words, min(width for _, width in shapes) - words, build_spans
    )


def _min_fixed_words(window_size: int) -> int:
    return (window_size + 1) // 2


def _slice_window(column: str) -> Column:
    return F.slice(column, col("start"), col("width"))


def _build_item_windows(
    benchmark: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Build windows for each benchmark item and its lowercase form, so that lowercased copies also match."""
    items_df = (
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            xxhash64("text").alias("item_key"),
            explode(array("text", lower("text"))).alias("text"),
        )
    )
    templates_df = _with_fixed_positions(_to_templates(items_df)).withColumn(
        "item_tokens", size("template")
    )
    num_tokens = col("item_tokens")
    num_fixed = size("fixed") - 2
    is_sparse = num_fixed.between(1, _min_fixed_words(window_size) - 1) & (
        2 * num_fixed < num_tokens
    )
    expanded_spans = when(is_sparse, array(_span(lit(1), num_tokens))).otherwise(
        _expand_windows(window_size, num_tokens)
    )
    windows_df = _windows(
        templates_df.filter(num_tokens >= max(min_item_tokens, 1)),
        array(least(num_tokens, lit(window_size))),
        expanded_spans,
    )
    return windows_df.select(
        "window_hash",
        "width",
        "item_id",
        "item_key",
        "item_tokens",
        "wide",
        when(is_sparse, num_fixed).alias("words"),
        when(is_sparse, get("fixed", 1) - 1).alias("lead"),
        col("start").alias("item_start"),
        col("values").alias("item_values"),
    ).distinct()


def _build_document_windows(
    docs: DataFrame, item_windows: DataFrame, window_size: int
) -> DataFrame:
    """Build windows for each document, using the window shapes found in `item_windows`."""
    shapes = item_windows.select("wide", "words", "lead", "width").distinct().collect()
    widths = sorted({shape.width for shape in shapes if not shape.wide}) or [
        window_size
    ]
    wide_shapes = [shape for shape in shapes if shape.wide]
    expanded_spans = [
        _item_shaped_windows(
            num_fixed,
            sorted(
                [shape.lead, shape.width]
                for shape in wide_shapes
                if shape.words == num_fixed
            ),
        )
        for num_fixed in sorted({shape.words for shape in wide_shapes if shape.words})
    ]
    if max_width := max(
        (shape.width for shape in wide_shapes if not shape.words), default=0
    ):
        expanded_spans.append(_expand_windows(window_size, lit(max_width)))
    templates_df = _with_fixed_positions(_to_templates(docs.select(row_key(), "text")))
    return _windows(templates_df, lit(widths), concat(array(), *expanded_spans))


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document windows to item windows on `window_hash`.

    If the item windows are too large to broadcast, a broadcast semi-join on just their hashes avoids most of the
    shuffle.
    """
    if (
        estimate_size_bytes(item_windows) > BROADCAST_LIMIT_BYTES
        and item_windows.count() <= MAX_BROADCAST_HASHES
    ):
        doc_windows = doc_windows.join(
            broadcast(item_windows.select("window_hash").distinct()),
            "window_hash",
            "left_semi",
        )
    return lookup_join(
        doc_windows, item_windows, ["window_hash"], limit_bytes=BROADCAST_LIMIT_BYTES
    )


def _find_item_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    min_tokens: int,
    min_item_tokens: int,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item."""
    item_windows = materialize(
        _build_item_windows(benchmark, window_size, min_item_tokens),
        "benchmark-windows",
    )
    doc_windows = _build_document_windows(docs, item_windows, window_size)
    window_matches = _join_windows(
        doc_windows.select("row_key", "start", "window_hash", "values"), item_windows
    )

    group_keys = ["row_key", "item_id", "item_key", "item_tokens"]
    item_span = _span(col("item_start"), col("width"))
    is_verbatim = col("values") == col("item_values")
    value_pairs = arrays_zip(
        split("item_values", " ").alias("old"), split("values", " ").alias("new")
    )
    offset = col("start") - col("item_start")
    occurrences_df = window_matches.groupBy(*group_keys, offset).agg(
        collect_set(item_span).alias("spans"),
        collect_set(when(is_verbatim, item_span)).alias("verbatim_spans"),
        array_distinct(flatten(collect_set(value_pairs))).alias("pairs"),
    )
    accepted_spans = when(_is_consistent_mapping(col("pairs")), col("spans")).otherwise(
        col("verbatim_spans")
    )
    spans_df = occurrences_df.select(
        *group_keys, "verbatim_spans", explode(accepted_spans).alias("span")
    )
    candidates_df = spans_df.groupBy(*group_keys).agg(
        collect_set("span").alias("spans"),
        F.max(~array_contains("verbatim_spans", col("span"))).alias("changed"),
    )
    positions = transform(
        "spans", lambda span: sequence(span["start"], span["start"] + span["width"] - 1)
    )
    num_covered = size(array_distinct(flatten(positions)))
    meets_threshold = (num_covered >= min_tokens) | (
        5 * num_covered >= 4 * col("item_tokens")
    )
    return candidates_df.filter(meets_threshold).withColumn(
        "coverage", num_covered / col("item_tokens")
    )


def _is_consistent_mapping(pairs: Column) -> Column:
    """Check that the distinct `pairs` map each `old` value to a single `new` value, and map names one-to-one."""
    name_pairs = F.filter(pairs, lambda pair: pair["old"].startswith(NAME))
    is_single_valued = size(array_distinct(pairs["old"])) == size(pairs)
    return is_single_valued & (
        size(array_distinct(name_pairs["new"])) == size(name_pairs)
    )
