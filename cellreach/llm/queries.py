"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, format_string, sha2

from cellreach.llm import (
    embeddings,
    exact,
    language,
    lines,
    mixing,
    pieces,
    quality,
    simhash,
    toxicity,
    urls,
)
from cellreach.llm.training import in_fold
from cellreach.operators.columns import ensure_parallelism
from cellreach.sources.tables import InputTables

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.95
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
MIXED_FRACTION = 0.5
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from Parquet."""
    return spark.read.parquet(InputTables(spark, data_dir).path(name))


def mixing_targets() -> list[mixing.Target]:
    """Return targets that downweight large sources, aim for 50% English tokens and upweight rare languages and topics."""
    return [
        mixing.Target("source", exponent=0.5),
        mixing.Target("lang", {"en": 0.5}, exponent=0.7),
        mixing.Target(mixing.topic_from_keywords("text"), exponent=0.9),
    ]


def _label_is_held_out() -> Column:
    return in_fold("doc_id", fold=2, folds=4)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_label_is_held_out())


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier, excluding the held-out labels."""
    return toxicity.fit_model(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def _classify(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = ensure_parallelism(docs, "doc_id").select(
        "doc_id", _label_is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate component."""
    components = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on an 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", fold=0, folds=5)
    prediction = language.fit_profiles(docs.filter(~held_out)).predict("text")
    predicted = ensure_parallelism(docs, "doc_id").select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predicted.select("doc_id", "held_out", "guess.*")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the minimum id in its connected component."""
    return embeddings.near_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return exact.exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host reputation fitted on the quality of all pages."""
    pages = read_table(spark, data_dir, "pages")
    return urls.classify_urls(
        pages,
        urls.fit_reputation(
            urls.label_page_quality(ensure_parallelism(pages, "page_id"))
        ),
        URL_RULES,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and a hash of its remaining text."""
    deduplicated = lines.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stratum, its calibrated sampling probability and whether it was sampled."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    plan = mixing.mixing_plan(
        docs, mixing_targets(), mixing.word_count("text"), MIXED_FRACTION
    )
    stratum_cols = (
        col("stratum")[axis].alias(name)
        for axis, name in enumerate(("source", "lang", "topic"))
    )
    return plan.select("doc_id", *stratum_cols, "n_tokens", "probability", "kept")


def tokenize(docs: DataFrame) -> DataFrame:
    """Return each document's SentencePiece token ids, its token count and whether the encoding round-trips."""
    return (
        pieces.load_model(PIECE_MODEL)
        .encode(docs, verify=True)
        .withColumn("n_tokens", array_size("token_ids"))
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``tokenize`` on the ``documents`` table."""
    return tokenize(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    score = toxicity_model(spark, data_dir).score("text")
    return _classify(
        read_table(spark, data_dir, "documents"), score, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Training uses only the positive labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_model(
        docs, trusted=_read_training_labels(spark, data_dir).filter("quality = 1")
    )
    return _classify(docs, model.score("text"), QUALITY_THRESHOLD)
