"""Small synthetic document tables for the tests, including deliberate edge cases."""

import random
from collections import Counter

import duckdb
from pyspark.sql.functions import create_map, lit

from duewatch.sources.local import create_local_dataframe
from tests.support import REFERENCE_QUERIES

SYLLABLES = {
    "aa": ["ka", "ro", "mi", "ten", "su", "bal", "or", "é"],
    "bb": ["zhy", "pf", "quu", "ächt", "gg", "wy", "dz", "ß"],
    "cc": ["да", "ны", "ко", "ре", "ст", "ви", "чу", "ж"],
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    row block digest key place found spans score rejected kept class n_bytes trains tie source a.b
""".split()


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


_STORY = generate_text(1, 300)
_PASSAGE = generate_text(2, 60)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "x"),
    (5, _STORY),
    (5, _STORY),
    (5, generate_text(3, 40)),
    (6, _STORY.replace("k", "K")),
    (7, _STORY.replace("é", "É")),
    (8, apply_random_edits(_STORY, 1, 2)),
    (9, _STORY.replace(" ", " \n\t")),
    (None, _STORY),
    (None, generate_text(4, 50)),
    (None, generate_text(4, 50)),
    (None, None),
    (-(2**63), f"{generate_text(5, 20)} {_PASSAGE}"),
    (2**63 - 1, f"{_PASSAGE} {generate_text(6, 20)} {_PASSAGE}"),
    (
        10,
        "\x00\x01 \x7f\u00a0\u2003 \u3000東京\U0001f4e6 \u0301e\uffff <|endoftext|> |\t| it's 12,5%",
    ),
    (11, "la " * 3_000),
    (12, "ab" * 5_000),
    (13, "b" + "ab" * 700),
    (14, f"{generate_text(7, 30_000)} {_PASSAGE}"),
    (15, "12 345 ... !?"),
]


def make_documents(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame, adding a map column and columns whose names collide with internal ones."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit("a"), lit(1))
    }
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


def collect_multiset(df, *columns):
    """Collect rows into a multiset for order-independent comparison. Supports nulls and arrays."""
    return as_multiset(
        row.values() for row in df.select(*columns or ["*"]).toArrow().to_pylist()
    )


def as_multiset(rows):
    return Counter(repr(tuple(row)) for row in rows)


def run_reference_query(data_dir, query_name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(REFERENCE_QUERIES[query_name]).to_arrow_table()
