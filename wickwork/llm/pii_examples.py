"""Synthetic PII training examples, built by inserting generated values into text from an unlabelled corpus.

Values use both standard formats and variants that the regexes miss, such as `ann [at] example [dot] org`.
Dates, prices and other look-alikes are inserted without a label as hard negatives.
"""

import string
from collections.abc import Sequence
from random import Random

from wickwork.llm.char_tagger import Example, Span
from wickwork.llm.pii_patterns import KINDS, find_pattern_spans

# Placeholders: # is a digit, N is an integer up to 255, and X is a hexadecimal string.
VALUE_FORMATS = {
    "ip": ["N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N", "N(.)N(.)N(.)N"],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "00## ### #######",
    ],
    None: [
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "#.#",
        "#.##.#",
        "$#,###.##",
        "N%",
        "N",
        "(####)",
        "####-####",
        "######",
        "#,###,###",
        "X",
        '"X"',
        "id=X",
        "at",
        "at N",
        "dot",
        "@N",
    ],
}
AT_SIGNS = ["@", "@", " @ ", " [at] ", "[at]", " (at) ", "(at)"]
DOTS = [".", ".", ".", " [dot] ", "[dot]", "(dot)"]
TOP_LEVEL_DOMAINS = ["com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk"]
# Separators between a value and its context. The tagger sees the end of a text as repeated newlines.
SEPARATORS = [" ", " ", " ", " ", ". ", ". ", ", ", ": ", ".\n", "\n" * 20]
CONTEXT_WORDS = 6


def generate_synthetic_examples(
    texts: Sequence[str], count: int = 8000, seed: int = 0
) -> list[Example]:
    """Generate examples that each embed a synthetic value in context from `texts`, skipping lines with PII matches."""
    rng = Random(seed)
    words = [
        word
        for text in texts
        for line in text.split("\n")
        if not find_pattern_spans(line)
        for word in line.split()
    ]
    words = words or [_random_name(rng, []) for _ in range(count)]
    names = [
        word.lower()
        for word in words
        if word.isascii() and word.isalpha() and 2 < len(word) < 10
    ]
    examples = []
    for _ in range(count):
        position = rng.randrange(len(words))
        left_sep, right_sep = rng.choices(SEPARATORS, k=2)
        prefix = " ".join(words[max(position - CONTEXT_WORDS, 0) : position]) + left_sep
        kind = rng.choice([*KINDS, "email", "phone", None, None, None])
        value = (
            _random_email(rng, names)
            if kind == "email"
            else _fill_format(rng, rng.choice(VALUE_FORMATS[kind]))
        )
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        hard_negatives = (
            [_fill_format(rng, rng.choice(VALUE_FORMATS[None]))]
            if rng.random() < 0.3
            else []
        )
        suffix_words = [
            words[position],
            *hard_negatives,
            *words[position + 1 : position + CONTEXT_WORDS],
        ]
        examples.append((prefix + value + right_sep + " ".join(suffix_words), spans))
    return examples


def _fill_format(rng: Random, value_format: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "X": lambda: rng.choice([str.lower, str.upper])(
            rng.randbytes(rng.randint(4, 16)).hex()
        ),
    }
    return "".join(
        generators[character]() if character in generators else character
        for character in value_format
    )


def _random_name(rng: Random, names: Sequence[str]) -> str:
    if names and rng.random() < 0.5:
        return rng.choice(names)
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _random_email(rng: Random, names: Sequence[str]) -> str:
    suffix = rng.choice([_random_name(rng, names), str(rng.randrange(100))])
    user = _random_name(rng, names) + rng.choice(
        ["", suffix, f".{suffix}", f"_{suffix}"]
    )
    domain_parts = [
        _random_name(rng, names) + rng.choice(["", "", "2"])
        for _ in range(rng.choice([1, 1, 2]))
    ]
    return (
        user
        + rng.choice(AT_SIGNS)
        + rng.choice(DOTS).join([*domain_parts, rng.choice(TOP_LEVEL_DOMAINS)])
    )
