"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = {
    "soft": "la le li mo mu na ne ri so va".split(),
    "hard": "kra tok zug pfi brä gut dek sko tsch ür".split(),
}

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "a",
    "12 + 3 = 15",
    "\x00 nul \x00",
    "İstanbul ΟΔΟΣ Straße café 東京 🙂 no break wide",
    "x" * 3000,
    "again and " * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key digest bytes node block bucket score start length offset ids spans leaks words lines failures kept "
    "n_words partition position document revealing found learnt origin tie target quality _place _slice count"
).split()


def generate_text(seed, n_words, language="soft"):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(f"{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def with_edge_case_rows(texts):
    """Return (ID, text) rows for ``texts`` plus edge cases, including a long text, a duplicate row and duplicate and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text("long", 30_000)]))
    return [
        *rows,
        *[(9000, generate_text("repeated", 70))] * 2,
        (9000, generate_text("shared", 70)),
        (None, generate_text("nameless", 70)),
    ]


def create_documents_df(spark, rows, extra_fields=(), partitions=3):
    """Create a repartitioned documents DataFrame with extra columns that expose column name collisions."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *extra_fields])
    table = pa.table(
        [[row[index] for row in rows] for index in range(len(schema))], schema=schema
    )
    conflicting_cols = {name: F.lit("not yours") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(conflicting_cols)
    )


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def to_multiset(df):
    """Collect a DataFrame into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the ``documents`` table in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return Counter(conn.sql(sql).fetchall())
