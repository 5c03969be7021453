"""Helpers for small test corpora. All texts are synthetic, including the toxic, spam and low-quality examples."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    _slice bad batch bucket cell component_id copies copy fingerprint grid hash host kept key label leader length lines
    node path position probability rank root row rule score size stratum text_hash token_ids vector verdict weight
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÉCOLE İ ß\u00a0x",
    "日本語 😀 \x00",
    "x" * 20_000,
    "long text " * 60_000,
]


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "ba ko mi tur en sha lo ri ve da"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark, records) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` records, with extra columns to test name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return add_conflicting_columns(spark.createDataFrame(table).repartition(3))


def run_sql(query: str, docs: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        return connection.sql(query).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
