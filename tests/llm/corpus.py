"""Test data builders for small corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = """
    carried row_key salt count size copies copy rate node root host path rule verdict kept score spans line lines cuts
    template templates start values width label language threshold component_id n_words limit targets weight
""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
_VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for b in _SYLLABLES for a in _SYLLABLES
]
_FREQUENCIES = [1 / rank for rank in range(3, len(_VOCABULARY) + 3)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int = 60, words_per_line: int = 30) -> str:
    """Generate random words with Zipf-like frequencies, in lines that end with a full stop."""
    words = Random(seed).choices(_VOCABULARY, _FREQUENCIES, k=n_words)
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


def generate_junk_text(seed: int, n_words: int = 60) -> str:
    """Generate low-quality text: a navigation menu, all caps, symbol noise or repeated words, depending on the seed."""
    words = words_of(generate_prose(seed, n_words))
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " ".join(words[i // 20] for i in range(n_words)),
    ][seed % 4]


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with a single language and source, and ids starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, blank texts, a very long text, a duplicate row and a duplicate id."""
    return [
        (1, None, "en", "web", None),
        (2, "", "en", "web", 0),
        (3, " \t\r\n\n ", None, None, 6),
        (4, generate_prose(4, 40_000, 5_000), "en", "web", None),
        (5, generate_prose(5), None, "web", None),
        (5, generate_prose(5), None, "web", None),
        (6, generate_prose(6), "en", None, None),
        (6, generate_prose(60), "en", None, None),
        (7, "É😀  x", "en", "", None),
        (None, generate_prose(8), "en", "web", None),
        (None, generate_prose(9), "en", "web", None),
        (None, None, None, None, None),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(table(spark, make_edge_case_rows(), DOCUMENT_SCHEMA))


def collect_values_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return df.toArrow().sort_by(df.columns[0])[column].to_pylist()
