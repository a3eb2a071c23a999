"""Parse possibly malformed HTML into text fragments and their enclosing elements, each with a subtree hash."""

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

# Element categories from the HTML standard: block-level, void (no content) and raw text (content is not HTML).
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul
""".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
# Maps a start tag to the open elements it implicitly closes, unless an element in SCOPE_TAGS lies between them.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
SCOPE_TAGS = frozenset("dl menu ol table ul".split())

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_PATTERN = re.compile(
    rf"(?P<text>[^<]++)|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(?P<raw>{'|'.join(RAW_TEXT_TAGS)})(?![\w-]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?|(?P<sign><)",
    re.IGNORECASE | re.DOTALL,
)
# Numeric references this large are not valid code points, and Python refuses to parse ints with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")

TextFragments = list[str | None]


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning text fragments `start` to `end`. `digest` hashes its tags and text, not attributes."""

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


def parse(html: str) -> tuple[TextFragments, list[Element]]:
    """Parse a page into decoded text fragments and the elements that contain text, in post-order (children first).

    A None fragment marks a block boundary. Comments, scripts and styles are skipped. As in a browser, missing end
    tags are implied and unmatched ones are ignored.
    """
    fragments, elements = [], []
    stack = [Element("", "", None, 0)]
    open_tags = Counter()

    def close_element(tag: str) -> None:
        while len(stack) > 1:
            element = stack.pop()
            open_tags[element.tag] -= 1
            element.end = len(fragments)
            if element.content:
                digest = blake2b(
                    "\0".join([element.tag, *element.content]).encode(), digest_size=8
                ).digest()
                element.digest = int.from_bytes(digest, signed=True)
                stack[-1].content.append(digest.hex())
                elements.append(element)
            if element.tag == tag:
                return

    def close_nearest(tags: set[str], stop_tags: frozenset[str]) -> None:
        if any(open_tags[tag] for tag in tags):
            nearest = next(
                element.tag
                for element in reversed(stack)
                if element.tag in tags or element.tag in stop_tags
            )
            if nearest in tags:
                close_element(nearest)

    for text, _, closing, tag, attributes, literal_lt in _TOKEN_PATTERN.findall(
        _OVERLONG_CHARREF_PATTERN.sub("\ufffd", html)
    ):
        if text or literal_lt:
            fragments.append(literal_lt or unescape(text))
            if not fragments[-1].isspace():
                stack[-1].content.append(fragments[-1].strip())
        elif tag := tag.lower():
            if closing and tag not in BLOCK_TAGS:
                close_nearest({tag}, BLOCK_TAGS)
            elif closing and open_tags[tag]:
                close_element(tag)
            elif not closing and tag in BLOCK_TAGS:
                close_nearest({"p"}, BLOCK_TAGS)
                close_nearest(IMPLIED_END_TAGS.get(tag, ()), SCOPE_TAGS)
            if tag in BLOCK_TAGS or tag == "br":
                fragments.append(" " if tag == "br" else None)
            if (
                not closing
                and tag not in VOID_TAGS
                and (tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/"))
            ):
                stack.append(Element(tag, attributes, stack[-1], len(fragments)))
                open_tags[tag] += 1
    close_element("")
    return fragments, elements
