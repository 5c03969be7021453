"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of a text, or of all texts in a language. Each document is
assigned the language whose profile has the smallest out-of-place distance from its own.
"""

import functools
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from cellreach.llm.batches import code_points, string_values
from cellreach.operators.columns import ensure_parallelism
from cellreach.operators.ranking import top_n_per_group

UNDETERMINED = "und"
# All profiles are serialized with every task, so the number of languages is capped.
MAX_LANGUAGES = 2_000

_SPACE = 32
_BITS_PER_CHAR = 21
_CHARS_PER_CHUNK = 1 << 18
_MAX_BUFFERED_COUNTS = 1 << 20

NgramCounts = tuple[np.ndarray, np.ndarray]


@functools.cache
def _build_word_char_bitmap() -> np.ndarray:
    """Build a bitmap with one bit per code point, set for letters and combining marks."""
    return np.packbits(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ]
    )


def _merge_counts(partials: Sequence[NgramCounts]) -> NgramCounts:
    ngrams, inverse = np.unique(
        np.concatenate([ngrams for ngrams, _ in partials]), return_inverse=True
    )
    return ngrams, np.bincount(
        inverse, np.concatenate([counts for _, counts in partials])
    ).astype(np.int64)


def _count_ngrams(text: str, word_char_mask: np.ndarray) -> NgramCounts:
    """Return the sorted 1- to 3-grams of the text's lowercased, space-padded words, with their counts.

    Each n-gram is encoded by packing its code points into a single integer.
    """
    codes = code_points(f" {text.lower()} ")
    is_letter = word_char_mask[codes]
    codes = np.where(is_letter, codes, _SPACE)[
        np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    ]
    total = None
    for start in range(0, len(codes), _CHARS_PER_CHUNK):
        unigrams = codes[start : start + _CHARS_PER_CHUNK + 2].astype(np.int64)
        bigrams = unigrams[:-1] << _BITS_PER_CHAR | unigrams[1:]
        trigrams = (bigrams[:-1] << _BITS_PER_CHAR | unigrams[2:])[
            unigrams[1:-1] != _SPACE
        ]
        unigrams = unigrams[:_CHARS_PER_CHUNK]
        counts = np.unique(
            np.concatenate(
                [unigrams[unigrams != _SPACE], bigrams[:_CHARS_PER_CHUNK], trigrams]
            ),
            return_counts=True,
        )
        total = _merge_counts([total, counts]) if total else counts
    return total


def _counts_by_language(labelled: DataFrame) -> DataFrame:
    """Return the ``count`` per ``lang`` and ``gram`` over all texts, pre-aggregating within each task."""
    word_char_bitmap = _build_word_char_bitmap()

    def flush(buffer: dict[str, list[NgramCounts]]) -> Iterator[pa.RecordBatch]:
        for language, partials in buffer.items():
            ngrams, counts = _merge_counts(partials)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_char_mask = np.unpackbits(word_char_bitmap).view(bool)
        buffer, buffer_size = defaultdict(list), 0
        for batch in batches:
            for language, text in zip(
                string_values(batch["lang"]), string_values(batch["text"])
            ):
                buffer[language].append(counts := _count_ngrams(text, word_char_mask))
                buffer_size += len(counts[0]) + 16
                if buffer_size > _MAX_BUFFERED_COUNTS:
                    yield from flush(buffer)
                    buffer, buffer_size = defaultdict(list), 0
        yield from flush(buffer)

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, gram long, count long"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's sorted n-grams and their ranks, plus the word-character bitmap used in training."""

    size: int
    profiles: dict[str, NgramCounts]
    word_characters: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the nearest language, ``lang_pred``, and its ``score``: 1 minus the normalised distance.

        An n-gram missing from a profile has an out-of-place distance of ``size``. Ties are broken by language name.
        The result is ``und`` with score 0 if the text is null or has no letters, or if there are no profiles.
        Long texts are not truncated, and no other column is used.
        """

        @arrow_udf("lang_pred string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            word_char_mask = np.unpackbits(self.word_characters).view(bool)
            predictions = [
                self._nearest(value, word_char_mask) for value in string_values(texts)
            ]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return nearest_language(text)

    def _nearest(self, text: str, word_char_mask: np.ndarray) -> tuple[str, float]:
        if not self.profiles or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text, word_char_mask)
        top_indices = np.sort(np.arange(len(ngrams)) - counts * len(ngrams))[
            : self.size
        ] % len(ngrams)
        ranks = np.argsort(top_indices)
        ngrams = ngrams[top_indices[ranks]]

        def compute_distance(lang_ngrams: np.ndarray, lang_ranks: np.ndarray) -> int:
            indices = np.searchsorted(lang_ngrams[:-1], ngrams)
            return int(
                np.where(
                    lang_ngrams[indices] == ngrams,
                    np.abs(lang_ranks[indices] - ranks),
                    self.size,
                ).sum()
            )

        distance, language = min(
            (compute_distance(*profile), name)
            for name, profile in self.profiles.items()
        )
        return language, 1 - distance / (self.size * len(ngrams))


def fit_profiles(
    docs: DataFrame, size: int = 400, text_col: str = "text", lang_col: str = "lang"
) -> LanguageProfiles:
    """Fit a profile of the top ``size`` n-grams per language, using the full text of every labelled document.

    Frequency ties are broken by n-gram length, then by code point. Duplicate rows are counted each time, null texts
    are skipped, and an empty input produces no profiles.
    """
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
    ).dropna()
    ranked = top_n_per_group(
        _counts_by_language(ensure_parallelism(labelled)),
        ["lang"],
        [desc("count"), "gram"],
        size,
        "gram",
    )
    rows = (
        ranked.select("lang", "gram", "place")
        .orderBy("lang", "gram")
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    if len(rows) > MAX_LANGUAGES * size:
        raise ValueError(f"{lang_col} has over {MAX_LANGUAGES} values")
    by_language = rows.to_pandas().groupby("lang")
    profiles = {
        name: (group["gram"].to_numpy(), group["place"].to_numpy() - 1)
        for name, group in by_language
    }
    return LanguageProfiles(size, profiles, _build_word_char_bitmap())
