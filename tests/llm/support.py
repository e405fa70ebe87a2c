"""Synthetic test documents and pure-Python reference implementations of shared steps."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quayside.session import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = "doc edit key node group size spans line place kept n_words lookup_key count a.b".split()


def random_text(seed, n_words):
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices("aeioulmnrstéß", k=length)) for length in lengths
    )


def documents(spark, texts):
    """Create a documents DataFrame from texts or (doc_id, text, lang, source) tuples."""
    rows = [
        t if isinstance(t, tuple) else (n, t, "en", "web") for n, t in enumerate(texts)
    ]
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_small_df(spark, rows_with_length, DOCUMENTS_SCHEMA).repartition(3)


def with_clashing_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def edge_case_rows():
    """Return rows covering nulls in each column, empty and very long texts, and a duplicate."""
    return [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \n\t\n", None, None),
        (4, random_text("long", 200_000), "en", "web"),
        (5, "x" * 300_000, "en", None),
        (6, random_text("twice", 80), None, "web"),
        (6, random_text("twice", 80), None, "web"),
        (None, random_text("no id", 80), "en", "web"),
        (-(2**63), "😀 \0 İ x y", "en", "web"),
    ]


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, column=None, key="doc_id"):
    return {row[key]: row[column] if column else row for row in collect_rows(df)}


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "conversations"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(query).to_arrow_table()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def reference_component_labels(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
