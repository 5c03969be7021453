"""A text quality classifier trained on trusted positives and an unlabelled corpus, with no negative examples.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). That risk requires the class prior (the fraction of good text in the corpus), which is estimated from the same
data with the best-bin method of Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).
"""

import functools
import itertools
import math
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from cellreach.llm.batches import utf8_values, iter_words
from cellreach.llm.training import (
    Block,
    Objective,
    BlockAggregator,
    bounded_sample,
    fit_on_blocks,
    minimize,
    sigmoid,
)
from cellreach.operators.columns import ensure_parallelism
from cellreach.scratch import materialize

# Byte classes: uppercase letters, digits, sentence punctuation, exclamation marks, and other ASCII symbols.
_BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?",
    b"!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_KIND_MATRIX = np.array(
    [[byte in kind for byte in range(256)] for kind in _BYTE_KINDS], np.float64
)
_STATISTICS = len(_BYTE_KINDS) + 7
_WORDS_PER_WINDOW = 256
_WORDS_PER_PHRASE = 5
_STEP = np.uint64(0x100000001B3)
_BYTES_AT_ONCE = 1 << 20
# Hinge feature knots, in standard deviations on either side of the trusted texts' mean.
_KNOTS = (1.0, 3.0)
_LEAST_DEVIATION = 0.005
_FOLDS = 4
_RANKING_PENALTY = 0.01


def _count_repeated_ngrams(text: bytes) -> int:
    """Count the word 5-grams that duplicate an earlier one anywhere in the text."""
    ngram_hashes = word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, iter_words(text)), np.uint64
    )
    for offset in range(1, _WORDS_PER_PHRASE):
        ngram_hashes = ngram_hashes[:-1] * _STEP + word_hashes[offset:]
    ngram_hashes.sort()
    return np.count_nonzero(ngram_hashes[1:] == ngram_hashes[:-1])


def _compute_statistics(text: bytes) -> np.ndarray:
    """Compute language-independent byte class, word and repetition statistics over the full text.

    Words and trigrams recur in any long text, so their repeats are counted per window. 5-grams are not windowed.
    """
    word_count = repeated_words = repeated_trigrams = top_word_count = (
        adjacent_repeats
    ) = 0
    for window in itertools.batched(iter_words(text), _WORDS_PER_WINDOW):
        frequencies = Counter(window)
        word_count += len(window)
        repeated_words += len(window) - len(frequencies)
        repeated_trigrams += len(window[2:]) - len(
            set(zip(window, window[1:], window[2:]))
        )
        top_word_count += max(frequencies.values())
        adjacent_repeats += sum(map(operator.eq, window, window[1:]))
    chunks = np.array_split(
        np.frombuffer(text, np.uint8), 1 + len(text) // _BYTES_AT_ONCE
    )
    byte_class_counts = _KIND_MATRIX @ sum(
        np.bincount(chunk, minlength=256) for chunk in chunks
    )
    # Smooth the denominators to avoid extreme ratios for very short texts.
    smoothed_bytes = len(text) + 50
    smoothed_words = word_count + 10
    repeats = np.array(
        [
            repeated_words,
            repeated_trigrams,
            top_word_count,
            adjacent_repeats,
            _count_repeated_ngrams(text),
        ]
    )
    return np.concatenate(
        [
            byte_class_counts / smoothed_bytes,
            repeats / smoothed_words,
            [math.log(smoothed_bytes / smoothed_words), math.log1p(word_count)],
        ]
    )


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([_compute_statistics(text) for text in utf8_values(texts)]).reshape(
        -1, _STATISTICS
    )


def _design_matrix(
    statistics: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Build the feature matrix for the linear model. The last column is the intercept."""
    z_scores = (statistics - mean) / std
    hinge_features = [
        np.log1p(np.maximum(sign * z_scores - knot, 0))
        for sign in (1, -1)
        for knot in _KNOTS
    ]
    return np.hstack([*hinge_features, np.ones((len(z_scores), 1))])


def _mean_loss(
    design: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, with all rows labelled positive (1) or negative (-1)."""
    margins = -label * (design @ weights)
    return np.logaddexp(0, margins).mean(), -label * (sigmoid(margins) @ design) / len(
        design
    )


def _negative_class_loss(weights: np.ndarray, block: Block) -> np.ndarray:
    """Return the gradient followed by the loss, both summed over a block with all rows labelled negative."""
    design, _ = block
    loss, gradient = _mean_loss(design, weights, -1)
    return len(design) * np.append(gradient, loss)


def non_negative_risk(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray | Objective,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and its gradient.

    The negative-class risk is the unlabelled loss minus the positives' contribution, clamped at 0. ``unlabelled`` is
    either a design matrix or a function mapping weights to the mean negative-label loss and its gradient.
    """
    (pos_loss, pos_grad), (pos_as_neg_loss, pos_as_neg_grad) = (
        _mean_loss(positives, weights, label) for label in (1, -1)
    )
    unlabelled_loss, unlabelled_grad = (
        unlabelled(weights)
        if callable(unlabelled)
        else _mean_loss(unlabelled, weights, -1)
    )
    if unlabelled_loss < prior * pos_as_neg_loss:
        return prior * pos_loss, prior * pos_grad
    return (
        prior * (pos_loss - pos_as_neg_loss) + unlabelled_loss,
        prior * (pos_grad - pos_as_neg_grad) + unlabelled_grad,
    )


def _fit(risk: Objective, features: int, penalty: float, models: int = 1) -> np.ndarray:
    penalties = np.tile(
        np.append(np.full(features - 1, penalty), penalty / 100), models
    )

    def regularised_risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = risk(weights)
        return loss + penalties @ weights**2 / 2, gradient + penalties * weights

    return minimize(regularised_risk, np.zeros(len(penalties)))


def _count_training_rows(block: Block) -> np.ndarray:
    """Count a block's training rows for each fold, i.e. the rows assigned to the other folds."""
    _, folds = block
    return len(folds) - np.bincount(folds, minlength=_FOLDS)


def _fold_losses(
    weights: np.ndarray, label: int, training_rows: np.ndarray, block: Block
) -> np.ndarray:
    """Return a block's contribution to the fold models' mean training losses: the gradient, then the summed loss."""
    design, folds = block
    sample_weights = (folds[:, None] != np.arange(_FOLDS)) / np.maximum(
        training_rows, 1
    )
    margins = -label * (design @ weights.reshape(_FOLDS, -1).T)
    return np.append(
        -label * (sample_weights * sigmoid(margins)).T @ design,
        (sample_weights * np.logaddexp(0, margins)).sum(),
    )


def _out_of_fold_scores(weights: np.ndarray, block: Block) -> np.ndarray:
    design, folds = block
    return (design * weights.reshape(_FOLDS, -1)[folds]).sum(axis=1)


def _count_rows_at_thresholds(
    weights: np.ndarray, thresholds: np.ndarray, block: Block
) -> np.ndarray:
    sorted_scores = np.sort(_out_of_fold_scores(weights, block))
    return len(sorted_scores) - np.searchsorted(sorted_scores, thresholds)


def estimate_prior(positives: np.ndarray, total: BlockAggregator, rows: int) -> float:
    """Estimate the fraction of positives among the unlabelled ``rows``, clipped to [0.01, 0.99].

    Rows are ranked by out-of-fold positive-class score. The top bin is assumed to contain only positives, so the prior
    is the fraction of unlabelled rows in that bin divided by the fraction of known positives in it. Returns 0.5 if
    there are too few rows for an estimate.
    """
    sample_sizes = len(positives), rows
    if min(sample_sizes) < _FOLDS:
        return 0.5
    pos_block = positives, np.arange(len(positives)) % _FOLDS
    pos_train_counts = _count_training_rows(pos_block)
    unlabelled_train_counts = total(_count_training_rows)

    def ranking_risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = _fold_losses(weights, 1, pos_train_counts, pos_block) + total(
            functools.partial(_fold_losses, weights, -1, unlabelled_train_counts)
        )
        return sums[-1], sums[:-1]

    # The fold models are independent, but fitting them jointly lets them share each pass over the corpus.
    weights = _fit(ranking_risk, positives.shape[1], _RANKING_PENALTY, models=_FOLDS)
    count_at_thresholds = functools.partial(
        _count_rows_at_thresholds,
        weights,
        np.sort(_out_of_fold_scores(weights, pos_block)),
    )
    pos_fractions = count_at_thresholds(pos_block) / len(positives)
    unlabelled_fractions = total(count_at_thresholds) / rows
    sampling_error = sum(math.sqrt(math.log(40) / (2 * size)) for size in sample_sizes)
    best_bin = np.argmin((unlabelled_fractions + sampling_error) / pos_fractions)
    return float(
        np.clip(unlabelled_fractions[best_bin] / pos_fractions[best_bin], 0.01, 0.99)
    )


def _fit_weights(
    positives: np.ndarray,
    total: BlockAggregator,
    rows: int,
    prior: float | None,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimise the PU risk over all unlabelled ``rows`` and return the weights and the class prior used."""

    def unlabelled_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        means = total(functools.partial(_negative_class_loss, weights)) / rows
        return means[-1], means[:-1]

    prior = estimate_prior(positives, total, rows) if prior is None else prior
    risk = functools.partial(
        non_negative_risk, positives=positives, unlabelled=unlabelled_loss, prior=prior
    )
    return _fit(risk, positives.shape[1], penalty), prior


def _compute_doc_statistics(texts_df: DataFrame) -> DataFrame:
    """Compute text ``statistics``, deduplicate to one row per document id, and assign each id a ``fold``."""

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(_statistics_matrix(texts)), pa.list_(pa.float64()))

    stats_df = texts_df.select("doc_id", statistics_udf("text").alias("statistics"))
    deduplicated_df = stats_df.groupBy("doc_id").agg(
        F.max("statistics").alias("statistics")
    )
    return materialize(
        deduplicated_df.withColumn("fold", pmod(xxhash64("doc_id"), lit(_FOLDS)))
    )


def _as_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _STATISTICS)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with linear ``weights`` and a class ``prior``.

    Statistics are standardised with the ``mean`` and standard ``deviation`` computed from the trusted texts.
    """

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text belongs to the trusted class.

        Only the text column is used, and long texts are not truncated. Null is scored as an empty string.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _design_matrix(_statistics_matrix(texts), self.mean, self.deviation)
                    @ self.weights
                )
            )

        return quality(text)


def fit_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_rows: int = 20_000,
    penalty: float = 0.002,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a PU quality classifier, using the document ids in ``trusted`` as positive labels.

    All documents form the unlabelled set, and a sample of at most ``max_rows`` trusted documents forms the positive
    set. Documents are deduplicated by id, and null ids are dropped. The ``prior`` is estimated unless provided. If
    there are no trusted documents, the model scores every text 0.5.
    """
    texts_df = docs.select(
        col(id_col).alias("doc_id"), col(text_col).alias("text")
    ).dropna(subset="doc_id")
    stats_df = _compute_doc_statistics(ensure_parallelism(texts_df, "doc_id"))
    trusted_ids = stats_df.select("doc_id").join(
        trusted.select(col(id_col).alias("doc_id")), "doc_id", "left_semi"
    )
    sample = (
        stats_df.join(broadcast(bounded_sample(trusted_ids, max_rows)), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    zero_weights = np.zeros(2 * len(_KNOTS) * _STATISTICS + 1)
    if not len(sample):
        return QualityModel(
            np.zeros(_STATISTICS), np.ones(_STATISTICS), zero_weights, 0.5
        )

    trusted_stats = _as_matrix(sample["statistics"].combine_chunks())
    num_rows = stats_df.count()
    mean = trusted_stats.mean(axis=0)
    std = trusted_stats.std(axis=0) + _LEAST_DEVIATION

    def to_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
        yield _design_matrix(_as_matrix(batch["statistics"]), mean, std), batch[
            "fold"
        ].to_numpy()

    def fit(total: BlockAggregator) -> tuple[np.ndarray, float]:
        return _fit_weights(
            _design_matrix(trusted_stats, mean, std), total, num_rows, prior, penalty
        )

    return QualityModel(
        mean,
        std,
        *fit_on_blocks(stats_df, num_rows * zero_weights.nbytes, to_blocks, fit),
    )
