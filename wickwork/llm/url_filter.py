"""URL allow/block filtering that propagates blocks to a page's aliases through redirects and canonical links."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    inline,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from wickwork.llm.components import find_component_roots
from wickwork.operators.joins import lookup_join, salted_join
from wickwork.sources.scratch import Store, materialize, workspace

RULE_SCHEMA = "host string, path string, action string"

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?i)^(utm_\w+|gclid|fbclid)="
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_OR_META_TAG = r"(?i)<(?:link|meta)\s[^<>]*+>"


def create_rules_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (host, path, action) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules)).cast(
        f"array<struct<{RULE_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict`, `alias_group` and `blocked_by` per page (`page_id`, `url`, `html`).

    A rule (`RULE_SCHEMA`, action `allow` or `block`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest matching rule wins, and ties resolve to allow.

    URLs are aliases if they differ only in scheme, `www.`, fragment, tracking parameters or a trailing slash, or if
    they are connected through canonical links, refresh tags and `redirects` (two columns: from, to). A page with no
    matching rule is blocked if a rule blocks any of its aliases, crawled or not; `blocked_by` holds the
    lexicographically smallest such rule. A page's own allow rule takes precedence but does not propagate to its
    aliases, because anyone can link to an allowed site.

    A null URL or one without `://` has an empty host and path, has no aliases and is allowed. Null html yields no
    links. Every input row gets a result, even if its id is null or duplicated. Other columns are ignored.
    """
    parsed_pages = pages.select(
        "page_id", "url", _extract_alias_targets(col("html")).alias("targets")
    )
    with workspace(pages.sparkSession, "url-filter") as store:
        parsed_pages = store(parsed_pages)
        links = parsed_pages.select("url", explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects.toDF("url", "target"))
        links = store(
            links.select(
                "url", _resolve_href(col("url"), col("target")).alias("target")
            )
        )

        urls = parsed_pages.select("url").union(
            links.select(explode(array("url", "target")))
        )
        addresses = store(
            _match_rules(urls, store(rules.select("host", "path", "action")), store)
        )
        roots = find_component_roots(
            links.select(_normalise_url("url"), _normalise_url("target")), store
        )
        verdicts = store(_with_verdicts(addresses, roots, store))

        page_addresses = parsed_pages.select("page_id", *_address_columns("url"))
        page_verdicts = salted_join(
            page_addresses, verdicts, ["host", "path", "node"], "uses", "page_id"
        )
        columns = [
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "alias_group",
            "blocked_by",
        ]
        return materialize(page_verdicts.select(*columns), "url-verdicts")


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group_index), lit(""))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _address_columns(url_col: str) -> list[Column]:
    node = coalesce(_normalise_url(url_col), lit(""))
    return [
        url_host(url_col).alias("host"),
        _extract_url_part(url_col, 2).alias("path"),
        node.alias("node"),
    ]


def _normalise_url(url_col: str) -> Column:
    """Normalise a URL so that equivalent forms compare equal. Return null if it has no host."""
    host = regexp_replace(url_host(url_col), r"^www\.|:(80|443)$", "")
    path = regexp_replace(_extract_url_part(url_col, 2), "/$", "")
    parameters = F.filter(
        split(_extract_url_part(url_col, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh tags."""

    def extract_attribute(tag: Column, name: str) -> Column:
        value = regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
        )
        return btrim(value, lit("\"' \t\r\n"))

    def extract_target(tag: Column) -> Column:
        is_canonical = extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
        is_refresh = lower(extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = regexp_extract(
            extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?["']?(.*)""",
            1,
        )
        href = when(is_canonical, extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(href, lit("&amp;"), lit("&"))

    tags = regexp_extract_all(
        regexp_replace(html, _INERT_MARKUP, ""), lit(_LINK_OR_META_TAG), 0
    )
    return F.filter(transform(tags, extract_target), lambda href: href != "")


def _resolve_href(base_url: Column, href: Column) -> Column:
    """Resolve an href to an absolute URL without dot segments. The scheme is omitted, as alias matching ignores it."""
    base_authority = concat(lit("://"), _extract_url_part(base_url, 1))
    base_path = _extract_url_part(base_url, 2)
    url = (
        when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), concat(lit(":"), href))
        .when(href.startswith("/"), concat(base_authority, href))
        .when(href.startswith("?"), concat(base_authority, base_path, href))
        .when(href.startswith("#") | (href == ""), base_url)
        .otherwise(
            concat(
                base_authority, regexp_replace(base_path, "/[^/]*$", ""), lit("/"), href
            )
        )
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    resolved_path = aggregate(
        split(substr(_extract_url_part(url, 2), lit(2)), "/"), lit(""), apply_segment
    )
    return concat(
        lit("://"),
        _extract_url_part(url, 1),
        resolved_path,
        lit("?"),
        _extract_url_part(url, 3),
    )


def _match_rules(urls: DataFrame, rules: DataFrame, store: Store) -> DataFrame:
    """Return each distinct address with its row count (`uses`) and its best matching `rule` and `action`, if any.

    An address is looked up once per distinct path length among a domain's rules, regardless of the number of rules.
    """
    domain = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    prefix = coalesce("path", lit(""))
    domain_rules = rules.filter(col("action").isin("allow", "block")).select(
        domain.alias("domain"),
        prefix.alias("prefix"),
        concat(domain, prefix).alias("rule"),
        "action",
    )
    prefix_lengths = store(
        domain_rules.groupBy("domain").agg(
            collect_set(length("prefix")).alias("lengths")
        )
    )
    labels = split("host", r"\.")
    domains = transform(
        labels,
        lambda _, index: array_join(F.slice(labels, index + 1, size(labels)), "."),
    )
    addresses = (
        urls.groupBy(*_address_columns("url"))
        .agg(count("*").alias("uses"))
        .withColumn("domain", explode(domains))
    )
    with_lengths = lookup_join(
        addresses, prefix_lengths, ["domain"], "left"
    ).withColumn("length", explode_outer("lengths"))
    prefixes = with_lengths.withColumn("prefix", left("path", "length"))
    candidates = lookup_join(prefixes, domain_rules, ["domain", "prefix"], "left")
    best_match = F.max(
        struct(length("rule"), col("action") == "allow", "rule", "action")
    )
    with_best_match = candidates.groupBy("host", "path", "node", "uses").agg(
        best_match.alias("best")
    )
    return with_best_match.select(
        "host", "path", "node", "uses", "best.rule", "best.action"
    )


def _with_verdicts(addresses: DataFrame, roots: DataFrame, store: Store) -> DataFrame:
    """Add `alias_group`, `blocked_by` (a direct or inherited block rule) and `verdict` to each address."""
    alias_group = coalesce("root", nullif("node", lit("")))
    with_groups = store(
        addresses.join(roots, "node", "left").withColumn("alias_group", alias_group)
    )
    direct_block = when(col("action") == "block", col("rule"))
    groups = with_groups.groupBy("alias_group").agg(
        F.min(direct_block).alias("inherited"), count("*").alias("members")
    )
    multi_member_groups = store(groups.filter(col("members") > 1))
    blocked_by = when(col("action").isNull(), col("inherited")).otherwise(direct_block)
    return salted_join(
        with_groups, multi_member_groups, ["alias_group"], "members", "node", "left"
    ).withColumns(
        {
            "blocked_by": blocked_by,
            "verdict": when(blocked_by.isNull(), "allow").otherwise("block"),
        }
    )
