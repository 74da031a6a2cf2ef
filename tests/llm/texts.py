"""Test corpus builders. All words, noise and insults are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from lineloom.llm import sql
from lineloom.sources.tables import read_with_inferred_schema
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_multiset,
    make_df,
    run_sql,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = "ba de fi go ku la me ni po ru sa té wü zo".split()
CONFLICTING_COLUMN_NAMES = (
    "key record id copy bucket position node label count size Kept pool order".split()
)


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count: int, seed: object, words_per_line: int = 25) -> str:
    """Generate random text with one sentence per line."""
    tokens = words(word_count, seed)
    lines = (
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, word_count, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    rng = random.Random(repr(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE\n",
    "o n e",
    "two words",
    "É😀 é😀\u00a0wide\u2003space \0 #*$%&|<>",
    "same\n\nsame\nsame\r\n \n \nsame",
    "a " * 9,
    "a b c d e f g h x a b c d e f g h",
    "x" * 100_000,
    generate_text(60_000, "long"),
]


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts with unique IDs and some nulls in each non-ID column."""
    categories = [None, "", "web"]
    return [
        (n - 3, text, categories[n % 3], categories[n % 2])
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]


def make_dirty_rows() -> list[tuple]:
    """Return the edge-case rows plus exact duplicates and rows with duplicate or null IDs."""
    duplicate_row = (100, generate_text(40, "repeated"), "en", "books")
    duplicate_id_rows = [
        (doc_id, generate_text(40, (doc_id, n)), "en", "web")
        for doc_id in (101, None)
        for n in "ab"
    ]
    return [
        *make_edge_case_rows(),
        *[duplicate_row] * 3,
        *duplicate_id_rows,
        (None, None, None, None),
    ]


def documents(spark, rows) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal ones, plus a map column whose name needs quoting."""
    conflicting_df = df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )
    return conflicting_df.withColumn("a.b c", create_map(lit(1), lit(2)))


def read_texts_by_id(spark, tables_dir: str) -> dict[int, str | None]:
    return dict(
        collect_multiset(
            read_with_inferred_schema(spark, tables_dir, "documents"), "doc_id", "text"
        ).keys()
    )


def write_corpus(folder, documents=(), pages=(), labels=()) -> str:
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "labels": LABELS_SCHEMA,
    }
    for (name, schema), rows in zip(schemas.items(), [documents, pages, labels]):
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_reference_sql(
    df: DataFrame, tables_dir: str, query_name: str
) -> None:
    assert_same_rows(df, run_sql(tables_dir, sql.statement(query_name)))
