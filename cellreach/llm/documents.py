"""Shared helpers for operators that process document DataFrames."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

ASCII_WHITESPACE = " \t\n\v\f\r"


def select_ids_and_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and a ``text_hash`` to distinguish rows with duplicate or null ids."""
    text = coalesce(col(text_col), lit(""))
    doc_id = col(id_col).cast("long")
    return docs.select(
        doc_id.alias("doc_id"), text.alias("text"), xxhash64(text).alias("text_hash")
    )


def filter_kept_rows(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one unchanged row of ``docs`` per ``doc_id`` and ``text_hash`` that ``decisions`` marks as ``kept``."""
    text_hash = xxhash64(coalesce(col(text_col), lit("")))
    # Struct keys that differ in nullability would be cast for the join, which would shuffle the texts a second time.
    join_key = concat_ws(":", col(id_col).cast("long"), text_hash)
    keys_to_keep = decisions.filter("kept").select(
        concat_ws(":", "doc_id", "text_hash").alias("key")
    )
    return (
        docs.select(join_key.alias("key"), struct("*").alias("row"))
        .withColumn("copy", row_number().over(Window.partitionBy("key").orderBy("key")))
        .filter("copy = 1")
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns, lit(seed)), 11) / float(1 << 53)
