"""Corpus pipeline: drop toxic, duplicate and near-duplicate documents, then sample a data mixture and tokenize it.

Every stage processes full texts and returns empty output for empty input. All but the last return input rows
unchanged, including any extra columns. Deduplication keeps one of a set of duplicate rows; the other stages treat
duplicates identically.
"""

from pyspark.sql import DataFrame, SparkSession

from cellreach import scratch
from cellreach.llm import exact, mixing, queries, simhash


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled documents in ``sf_dir``. Null text counts as empty."""
    return queries.toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest ID.

    Null text counts as empty.
    """
    return exact.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample rows to match the target source, language and topic proportions. Null is its own source or language."""
    return mixing.mix(
        docs,
        queries.mixing_targets(),
        mixing.word_count("text"),
        queries.MIXED_FRACTION,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs, with a round-trip decoding check. Null text yields null."""
    return queries.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output to the shared checkpoint directory for the next to read."""
    output_dir = (
        f"{scratch.get_checkpoint_dir(spark)}/{scratch.generate_unique_name('corpus')}"
    )
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
