"""Extract the main text of a page, given the subtrees that recur on its host."""

import re
from collections.abc import Iterable
from itertools import accumulate, groupby

from wickwork.llm.html_tree import Element, TextFragments, parse

# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu nav navbar navigation newsletter
    notice pagination popup promo related share sidebar social sponsor sponsored subscribe widget
""".split())

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as `has-sidebar` and `post-header` contain one of those keywords but are not boilerplate.
_NAME_ALLOWLIST_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]|\b(?:article|entry|post|story)[-_]+header"
)
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?i)(?:\d+ |reader )?comments(?: \(\d+\))?|leave a (?:comment|reply)|related (?:articles|posts|stories)"
)
_HIDDEN_PATTERN = re.compile(
    r"""(?i)\shidden(?:\s*=|\s*$|\s+[\w-]+\s*=)|display\s*:\s*none|aria-hidden\s*=\s*["']?true"""
)
_MAIN_ROLE_PATTERN = re.compile(r"""(?i)\srole\s*=\s*["']?main\b""")


def main_text(
    html: str, common_digests: set[int], constant_digests: set[int]
) -> tuple[str, int]:
    """Return the page text without boilerplate or recurring subtrees, and the number of recurring subtrees removed."""
    fragments, elements = parse(html)
    boilerplate = _find_boilerplate_elements(fragments, elements)
    boilerplate_mask = _build_coverage_mask(boilerplate, len(fragments))
    articles = _find_article_elements(
        [
            element
            for element in elements
            if boilerplate_mask.find(0, element.start, element.end) >= 0
        ]
    )
    article_mask = _build_coverage_mask(articles, len(fragments))
    content_parents = {
        element.parent
        for element in elements
        if element.tag == "p" and element.digest not in common_digests
    }

    def may_be_quoted(element: Element) -> bool:
        return (
            article_mask.find(1, element.start, element.end) >= 0
            or element.tag == "p"
            and element.parent in content_parents
        )

    recurring = [
        e
        for e in elements
        if e.digest in constant_digests
        or e.digest in common_digests
        and not may_be_quoted(e)
    ]

    def extract_text(excluded_subtrees: list[Element]) -> str:
        remaining = _mask_fragments(
            fragments,
            _build_coverage_mask(excluded_subtrees + boilerplate, len(fragments)),
        )
        if articles:
            return _join_fragments(
                _mask_fragments(
                    remaining, (not in_article for in_article in article_mask)
                )
            )
        return _join_fragments(
            _find_main_content(_remove_link_dense_blocks(remaining, elements), elements)
        )

    text = extract_text(recurring)
    return (text, len(recurring)) if text else (extract_text([]), 0)


def _mask_fragments(fragments: TextFragments, mask: Iterable[int]) -> TextFragments:
    """Replace masked fragments with empty strings, preserving block boundaries."""
    return [
        fragment and "" if is_masked else fragment
        for fragment, is_masked in zip(fragments, mask)
    ]


def _join_fragments(fragments: TextFragments) -> str:
    blocks = (
        "".join(group).split()
        for is_break, group in groupby(fragments, lambda fragment: fragment is None)
        if not is_break
    )
    return "\n\n".join(" ".join(words) for words in blocks if words)


def _remove_link_dense_blocks(
    fragments: TextFragments, elements: list[Element]
) -> TextFragments:
    """Mask blocks with a link density of 50% or more."""
    link_mask = _build_coverage_mask(
        (element for element in elements if element.tag == "a"), len(fragments)
    )
    drop_mask = []
    for _, block in groupby(zip(fragments, link_mask), lambda pair: pair[0] is None):
        signed_lengths = [
            len((fragment or "").strip()) * (1 if is_link else -1)
            for fragment, is_link in block
        ]
        drop_mask += [sum(signed_lengths) >= 0] * len(signed_lengths)
    return _mask_fragments(fragments, drop_mask)


def _find_main_content(
    fragments: TextFragments, elements: list[Element]
) -> TextFragments:
    """Return the fragments of the smallest element with the sole `h1` and most other text, or else the whole page."""
    offsets = _cumulative_lengths(fragments)

    def text_length(element: Element) -> int:
        return offsets[element.end] - offsets[element.start]

    titles = [
        element for element in elements if element.tag == "h1" and text_length(element)
    ]
    if len(titles) == 1:
        for element in elements:
            if _contains_any(element, titles) and 2 * text_length(element) > offsets[
                -1
            ] + text_length(titles[0]):
                return fragments[element.start : element.end]
    return fragments


def _cumulative_lengths(fragments: TextFragments) -> list[int]:
    """Return prefix sums of the stripped fragment lengths, from 0 to the total."""
    return [0, *accumulate(len((fragment or "").strip()) for fragment in fragments)]


def _build_coverage_mask(elements: Iterable[Element], n_fragments: int) -> bytearray:
    """Return a mask that is 1 for each text fragment inside any of the elements."""
    mask, covered_end = bytearray(n_fragments), 0
    for start, end in sorted((element.start, element.end) for element in elements):
        if end > covered_end:
            start, covered_end = max(start, covered_end), end
            mask[start:end] = b"\1" * (end - start)
    return mask


def _is_main(element: Element) -> bool:
    return element.tag == "main" or bool(
        element.attributes and _MAIN_ROLE_PATTERN.search(element.attributes)
    )


def _contains_any(container: Element, elements: list[Element]) -> bool:
    return any(
        container.start <= element.start and element.end <= container.end
        for element in elements
    )


def _find_article_elements(elements: list[Element]) -> list[Element]:
    """Return articles containing an `h1`, falling back to main elements, then to any articles plus the `h1`s."""
    titles = [element for element in elements if element.tag == "h1"]
    articles = [element for element in elements if element.tag == "article"]
    titled_articles = [
        article for article in articles if _contains_any(article, titles)
    ]
    return (
        titled_articles
        or [element for element in elements if _is_main(element)]
        or articles + (titles if articles else [])
    )


def _find_boilerplate_elements(
    fragments: TextFragments, elements: list[Element]
) -> list[Element]:
    """Return the elements identified as boilerplate by their markup or leading heading.

    Elements that wrap the article, and the header containing its title, are excluded.
    """
    titles = [element for element in elements if element.tag == "h1"]
    offsets = _cumulative_lengths(fragments)
    landmarks = [
        e
        for e in elements
        if _is_main(e) or e.tag == "article" and _contains_any(e, titles)
    ]
    landmarks += [
        title
        for title in titles
        if any(_contains_any(landmark, [title]) for landmark in landmarks)
    ]
    leading_headings = (
        e
        for e in elements
        if e.tag in ("h2", "h3", "h4") and offsets[e.start] == offsets[e.parent.start]
    )
    boilerplate_sections = [
        e.parent
        for e in leading_headings
        if _BOILERPLATE_HEADING_PATTERN.fullmatch(
            _join_fragments(fragments[e.start : e.end])
        )
    ]

    def wraps_article(element: Element) -> bool:
        has_most_text = (
            2 * (offsets[element.end] - offsets[element.start]) > offsets[-1]
        )
        return (
            _contains_any(element, landmarks)
            if landmarks
            else has_most_text and _contains_any(element, titles)
        )

    return [
        element
        for element in (
            *filter(_has_boilerplate_markup, elements),
            *boilerplate_sections,
        )
        if not wraps_article(element)
    ]


def _has_boilerplate_markup(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS:
        return True
    if not element.attributes or element.tag in ("html", "body"):
        return False
    names = " ".join(_NAME_ATTRIBUTE_PATTERN.findall(element.attributes)).split()
    words = {
        w.lower()
        for name in names
        if not _NAME_ALLOWLIST_PATTERN.search(name)
        for w in _NAME_WORD_PATTERN.findall(name)
    }
    return not BOILERPLATE_NAMES.isdisjoint(words) or bool(
        _HIDDEN_PATTERN.search(element.attributes)
    )
