"""Helpers for building small corpora. All text here and in this directory's tests is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

SYLLABLES = {
    "aa": ["th", "er", "on", "ing", "wh", "ly", "ed", "st"],
    "bb": ["sch", "ung", "ei", "ä", "keit", "er", "pf", "ß"],
    "cc": ["ción", "ez", "ñ", "ado", "ll", "os", "er", "í"],
    "dd": ["ко", "ст", "ный", "пр", "ов", "ие", "да", "ж"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "ONE",
    "two  words",
    "two\nwords\n",
    "Élan élan ÉLAN İ ß",
    "no\u00a0break\u2028here \x1c \x00 \x85",
    "\U0001d4b3 \U0001f600 e\u0301 \u0301x 漢字かな",
    "12345 !!! <|endoftext|> it's #*$%&|<>",
    "same same same same same same",
]

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key finding Finding_ words found cell listed digest prediction".split()
)


def random_words(seed, count, lang="aa"):
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(3, 6))) for _ in range(count)
    ]


def random_text(seed, count=60, lang="aa"):
    return " ".join(random_words(seed, count, lang))


def with_ids(texts, first=0):
    return list(enumerate(texts, first))


def make_documents_df(spark, rows, clashing=False):
    table = make_arrow_table(DOCUMENTS_SCHEMA, rows)
    for name in CLASHING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def write_table(folder, name, schema, rows):
    pq.write_table(make_arrow_table(schema, rows), f"{folder}/{name}.parquet")


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_records(df)}


def assert_clashing_columns_preserved(row):
    assert [row[name] for name in CLASHING_COLUMNS] == CLASHING_COLUMNS
