"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). N-gram counts are capped at three and are not
normalised by text length, so an insult contributes as much to a long text's score as to a short one's.
"""

import functools
import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    when,
    xxhash64,
)

from cellreach.functions.batches import lengths_to_offsets
from cellreach.llm.batches import bounded_slices, code_points, string_values
from cellreach.llm.training import (
    Block,
    BlockAggregator,
    bounded_sample,
    fit_on_blocks,
    minimize,
    sigmoid,
)
from cellreach.operators.columns import ensure_parallelism
from cellreach.scratch import broadcast_if_small, materialize

_SHORTEST, _LONGEST = 3, 6
_SLOT_BITS = 22
_CHARS_PER_CHUNK = 1 << 18
_ENTRIES_PER_BLOCK = 1 << 18
_ENTRY_BYTES = 5
_STEP = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Critical value at p = 0.001 for the G-test of independence between an n-gram and the label.
_G_TEST_THRESHOLD = 10.83
_LOG_TF_VALUES = np.log2(np.float32([1, 2, 3, 4]))
_SEPARATORS = np.array(
    [re.match(r"\w", chr(code)) is None for code in range(256)] + [False]
)


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Hash every n-gram occurrence after lowercasing and collapsing runs of whitespace and punctuation to one space."""
    codes = code_points(f" {text.lower()} ")
    is_separator = _SEPARATORS[np.minimum(codes, len(_SEPARATORS) - 1)]
    codes = np.where(is_separator, ord(" "), codes)[
        np.concatenate([[True], ~(is_separator[1:] & is_separator[:-1])])
    ]
    for start in range(0, len(codes), _CHARS_PER_CHUNK):
        hashes = window = codes[start : start + _CHARS_PER_CHUNK + _LONGEST].astype(
            np.uint64
        )
        for length in range(2, _LONGEST + 1):
            hashes = hashes[:-1] * _STEP + window[length - 1 :]
            if length >= _SHORTEST:
                yield (hashes * _MIX >> 64 - _SLOT_BITS).view(np.int64)


def _count_occurrences(
    slots: np.ndarray, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector for each text: indices into ``slots`` and their n-gram counts, capped at 3."""
    slot_to_feature = np.full(1 << _SLOT_BITS, -1, np.int32)
    slot_to_feature[slots] = np.arange(len(slots))
    is_selected = slot_to_feature >= 0
    for text in string_values(texts):
        indices = counts = np.empty(0, np.int32)
        for chunk in itertools.batched(_hash_ngrams(text), _LONGEST - _SHORTEST + 1):
            hashes = np.concatenate(chunk)
            features = np.concatenate(
                [
                    indices.repeat(counts),
                    slot_to_feature[hashes[is_selected.take(hashes)]],
                ]
            )
            indices, counts = np.unique(features, return_counts=True)
            counts = np.minimum(counts, 3)
        yield indices, counts


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the minimum id and maximum label. Only texts that share a hash are shuffled."""
    hashed = labelled.withColumn("text_hash", xxhash64("text"))
    duplicate_hashes = broadcast_if_small(
        hashed.groupBy("text_hash").count().filter("count > 1").select("text_hash")
    )
    duplicate_groups = hashed.join(duplicate_hashes, "text_hash", "left_semi").groupBy(
        "text_hash", "text"
    )
    deduplicated = materialize(
        duplicate_groups.agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        )
    )
    return hashed.join(duplicate_hashes, "text_hash", "left_anti").unionByName(
        deduplicated
    )


def _document_frequencies(labelled: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts containing each ``slot``, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean, toxic = counts = np.zeros((2, 1 << _SLOT_BITS), np.int32)
        last_seen_row = np.zeros(1 << _SLOT_BITS, np.int32)
        rows = (
            row
            for batch in batches
            for row in zip(batch["label"].to_pylist(), string_values(batch["text"]))
        )
        for row_number, (label, text) in enumerate(rows, 1):
            for hashes in _hash_ngrams(text):
                counts[label][hashes[last_seen_row[hashes] != row_number]] += 1
                last_seen_row[hashes] = row_number
        seen_slots = np.flatnonzero(clean | toxic).astype(np.int32)
        yield pa.record_batch(
            {"slot": seen_slots, "clean": clean[seen_slots], "toxic": toxic[seen_slots]}
        )

    partial_counts = labelled.select("label", "text").mapInArrow(
        count_partition, "slot int, clean int, toxic int"
    )
    return partial_counts.groupBy("slot").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _select_features(frequencies: DataFrame, class_counts: dict[str, int]) -> pa.Table:
    """Select the slots associated with the label by a G-test, each with its smoothed log-count ``ratio``."""
    pooled_rate = (col("clean") + col("toxic")) / sum(class_counts.values())
    cells = [(col(name), total * pooled_rate) for name, total in class_counts.items()]
    cells += [
        (total - col(name), total * (1 - pooled_rate))
        for name, total in class_counts.items()
    ]
    g_stat = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    log_p_clean, log_p_toxic = (
        log((col(name) + 1) / (class_counts[name] + 2)) for name in ("clean", "toxic")
    )
    scored = frequencies.select(
        "slot", (log_p_toxic - log_p_clean).alias("ratio"), g_stat.alias("evidence")
    )
    return (
        scored.filter(col("evidence") >= _G_TEST_THRESHOLD)
        .drop("evidence")
        .toArrow()
        .sort_by("slot")
    )


def _sparse_blocks(examples: pa.RecordBatch) -> Iterator[Block]:
    """Split the examples into CSR blocks of (labels, row offsets, feature indices, counts)."""
    lengths = examples["entries"].value_lengths().to_numpy()
    for chunk in bounded_slices(lengths, _ENTRIES_PER_BLOCK):
        labels = examples["label"][chunk].to_numpy()
        entries = examples["entries"][chunk].flatten().to_numpy()
        yield labels, lengths_to_offsets(lengths[chunk]), entries >> 2, (
            entries & 3
        ).astype(np.uint8)


def _block_loss(weights: np.ndarray, block: Block) -> np.ndarray:
    """Return the gradient of a block's logistic loss, with the loss appended as the last element."""
    labels, offsets, indices, counts = block
    values = _LOG_TF_VALUES.take(counts)
    logits = np.add.reduceat(weights.take(indices) * values, offsets[:-1])
    grad_terms = np.repeat(sigmoid(logits) - labels, np.diff(offsets)) * values
    return np.append(
        np.bincount(indices, grad_terms, len(weights)),
        (np.logaddexp(0, logits) - labels * logits).sum(),
    )


def _fit_logistic(
    ratios: np.ndarray, penalty: float, total: BlockAggregator
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression and return the feature weights and bias."""
    scales = np.append(ratios, 1)
    penalties = np.append(np.full(len(ratios), penalty), penalty / 100)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = total(functools.partial(_block_loss, weights * scales))
        return (
            sums[-1] + penalties @ weights**2 / 2,
            sums[:-1] * scales + penalties * weights,
        )

    weights = minimize(objective, np.zeros(len(scales)), tolerance=1e-6) * scales
    return weights[:-1], float(weights[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the hash ``slots`` of the selected n-grams, their ``weights`` and the ``bias``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Long texts are not truncated, and no other column is used.

        A null or empty text has no features, so its score depends only on the bias.
        """

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = _count_occurrences(self.slots, texts)
            logits = np.array(
                [
                    self.weights[indices] @ _LOG_TF_VALUES[counts]
                    for indices, counts in features
                ]
            )
            return pa.array(sigmoid(logits + self.bias), pa.float64())

        return toxicity(text)

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unmodified and including duplicates."""
        return ensure_parallelism(docs).filter(self.score(text_col) < threshold)


def fit_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    penalty: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on documents labelled 0 or 1. An id or text with both labels is treated as toxic.

    Null ids and other labels are ignored. Texts are deduplicated, and null text is treated as empty.
    Every n-gram that passes the G-test gets a weight. The test and the log-count ratios use all labelled texts. The
    regression is fitted on a sample of at most ``max_rows`` of them, with an L2 ``penalty``. If either class is
    missing, every text gets the same score: 0.01, or 0.99 if all labels are toxic.
    """
    texts = docs.select(
        col(id_col).alias("doc_id"), coalesce(col(text_col), lit("")).alias("text")
    )
    doc_labels = labels.select(
        col(id_col).alias("doc_id"), col(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = _deduplicate_texts(
        ensure_parallelism(texts, "doc_id").join(
            broadcast_if_small(doc_labels), "doc_id"
        )
    )
    keys = materialize(labelled.drop("text"))
    class_counts = dict(keys.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(
            np.empty(0, np.int32),
            np.empty(0),
            float(np.log(99) * (1 if 1 in class_counts else -1)),
        )

    features = _select_features(
        _document_frequencies(labelled),
        {"clean": class_counts[0], "toxic": class_counts[1]},
    )
    slots = features["slot"].to_numpy()

    @arrow_udf("array<int>")
    def encode_features(values: pa.Array) -> pa.Array:
        # Append a constant feature with count 1 to every row; its weight is the bias.
        bias_entry = len(slots) << 2 | 1
        rows = (
            np.append(indices << 2 | counts, bias_entry)
            for indices, counts in _count_occurrences(slots, values)
        )
        return pa.array([row.astype(np.int32) for row in rows], pa.list_(pa.int32()))

    sampled_keys = bounded_sample(keys.select("doc_id", "text_hash"), max_rows)
    sample = labelled.join(broadcast(sampled_keys), sampled_keys.columns, "left_semi")
    examples = materialize(
        sample.select("doc_id", "label", encode_features("text").alias("entries"))
    )
    size_bytes = _ENTRY_BYTES * examples.agg(F.sum(array_size("entries"))).first()[0]
    fit = functools.partial(_fit_logistic, features["ratio"].to_numpy(), penalty)
    return ToxicityModel(
        slots, *fit_on_blocks(examples, size_bytes, _sparse_blocks, fit)
    )
