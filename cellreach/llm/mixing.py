"""Sampling a corpus to target token shares by iterative proportional fitting. Everything here runs in the JVM.

Tokens are summed per stratum: a combination of source, language, topic or any other dimension with a target. The
stratum weights are then raked, i.e. scaled to each target in turn until all targets are met. Each weight, capped at
1 because sampling is without replacement, is the sampling probability for the documents in its stratum.
"""

import functools
import logging
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    contains,
    count,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from cellreach.llm.documents import uniform
from cellreach.llm.groups import salted_left_join, with_group_aggregate
from cellreach.scratch import materialize

_log = logging.getLogger(__name__)

# Keywords that indicate a document's topic. The first topic with a match in the text is used.
TOPIC_CUES = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": ("password", "_KEY", "import ", "://"),
    "contact": ("@",),
}
# Up to this many strata are broadcast and raked without a shuffle. Above it, salted shuffles give the same result.
FEW_STRATA = 500_000
_SWEEPS_PER_JOB = 6
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Target:
    """Target token shares for the values of the column or expression ``by``. Null is treated as a value.

    Values listed in ``shares``, as strings, get that share. The others split the remainder in proportion to their
    token counts raised to ``exponent``: 1 preserves their proportions and 0 makes them uniform. The shares of the
    values present in the data are then normalised to sum to 1.
    """

    by: Column | str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self):
        if any(share < 0 for share in self.shares.values()):
            raise ValueError("a share cannot be negative")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0))


def topic_from_keywords(
    text: Column | str, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_CUES
) -> Column:
    """Infer a coarse topic for corpora without topic labels: the first with a keyword match, otherwise ``general``."""
    matches = (
        when(
            functools.reduce(
                operator.or_, (contains(text, lit(keyword)) for keyword in keywords)
            ),
            topic,
        )
        for topic, keywords in topic_keywords.items()
    )
    return coalesce(*matches, lit("general"))


def _margin_key(axis: int) -> Column:
    """Return a stratum's value for one target, wrapped in an array to make it a null-safe join key."""
    return F.slice("stratum", axis + 1, 1).alias("margin")


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, is_small: bool
) -> DataFrame:
    return (
        rows.join(broadcast(lookup), key, "left")
        if is_small
        else salted_left_join(rows, lookup, key, spread_by)
    )


def _compute_token_goals(
    strata: DataFrame, axis: int, target: Target, budget: float
) -> DataFrame:
    """Compute how many tokens each margin of a target should contribute."""
    margins = strata.groupBy(_margin_key(axis)).agg(F.sum("tokens").alias("tokens"))
    share_cases = (
        when(col("margin")[0] == value, float(share))
        for value, share in target.shares.items()
    )
    explicit_share = coalesce(*share_cases, lit(None).cast("double"))
    smoothed = when(explicit_share.isNull(), F.pow("tokens", target.exponent))
    explicit_total, smoothed_total = margins.agg(
        F.sum(explicit_share), F.sum(smoothed)
    ).first()
    remainder = max(0.0, 1.0 - sum(target.shares.values())) if smoothed_total else 0.0
    share = coalesce(explicit_share, remainder * smoothed / (smoothed_total or 1.0)) / (
        (explicit_total or 0.0) + remainder or 1.0
    )
    return margins.select("margin", (budget * share).alias(f"goal_{axis}"))


def _scale_to_goal(strata: DataFrame, axis: int, is_small: bool) -> DataFrame:
    """Scale the weights in each margin of one target by the ratio of its token goal to its expected token count."""
    sampled_tokens = col("tokens") * _sampling_probability()
    if is_small:
        df = strata
        expected_tokens = F.sum(sampled_tokens).over(
            Window.partitionBy(col("stratum")[axis])
        )
    else:
        keyed = materialize(strata.select("*", _margin_key(axis)))
        expected_tokens = col("expected")
        df = with_group_aggregate(
            keyed, "expected", F.sum, sampled_tokens, key="margin", spread_by="stratum"
        )
    factor = coalesce(try_divide(f"goal_{axis}", expected_tokens), lit(0.0))
    weight = least(col("weight") * factor, lit(_MAX_WEIGHT)).alias("weight")
    return df.select(*(name for name in strata.columns if name != "weight"), weight)


def rake(
    strata: DataFrame,
    targets: Sequence[Target],
    fraction: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 3_000,
) -> DataFrame:
    """Compute the sampling ``probability`` of each ``stratum`` by iterative proportional fitting.

    Each input row has a ``stratum`` array with one value per target, and a positive ``tokens`` count.

    Raking stops when no probability changes by more than ``tolerance``, and raises if it has not converged after
    ``max_sweeps``. A value with too few tokens for its share is included in full. If targets conflict, the first takes
    precedence. Both cases log a warning.
    """
    token_counts = materialize(strata)
    n_strata, total_tokens = token_counts.agg(count("*"), F.sum("tokens")).first()
    is_small = n_strata <= FEW_STRATA
    strata = token_counts.withColumn("weight", lit(float(fraction)))
    for axis, target in enumerate(targets):
        goals = _compute_token_goals(
            token_counts, axis, target, fraction * (total_tokens or 0)
        )
        strata = _join_lookup(
            strata.select("*", _margin_key(axis)), goals, "margin", "stratum", is_small
        ).drop("margin")

    for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
        strata = (strata.coalesce(1) if is_small else strata).withColumn(
            "before", _sampling_probability()
        )
        for axis in list(reversed(range(len(targets)))) * _SWEEPS_PER_JOB:
            strata = _scale_to_goal(strata, axis, is_small)
        strata = materialize(strata)
        if strata.filter(
            F.abs(_sampling_probability() - col("before")) > tolerance
        ).isEmpty():
            _warn_of_missed_goals(strata, targets)
            return strata.select(
                "stratum", F.round(_sampling_probability(), 9).alias("probability")
            )
    raise RuntimeError(f"raking has not settled after {max_sweeps} sweeps")


def _warn_of_missed_goals(strata: DataFrame, targets: Sequence[Target]) -> None:
    for axis, target in enumerate(targets):
        ratio = try_divide(
            F.sum(col("tokens") * _sampling_probability()), F.max(f"goal_{axis}")
        )
        if (
            n_missed := strata.groupBy(_margin_key(axis))
            .agg(ratio.alias("met"))
            .filter("abs(met - 1) > 0.01")
            .count()
        ):
            _log.warning(
                "%d values of %s miss their target by over 1%%", n_missed, target.by
            )


def _draw_sample(
    docs: DataFrame,
    targets: Sequence[Target],
    tokens: Column,
    fraction: float,
    seed: int,
    id_col: str,
) -> DataFrame:
    if not targets or not 0 < fraction <= 1:
        raise ValueError("mixing needs a target and a fraction above 0 and up to 1")
    stratum_cols = (
        col(target.by) if isinstance(target.by, str) else target.by
        for target in targets
    )
    rows = docs.select(
        struct("*").alias("row"),
        col(id_col).alias("doc_id"),
        array(*(column.cast("string") for column in stratum_cols)).alias("stratum"),
        greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
    )
    strata = (
        rows.groupBy("stratum")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    rates = rake(strata, targets, fraction)
    joined = _join_lookup(
        rows, rates, "stratum", "doc_id", rates.count() <= FEW_STRATA
    ).fillna({"probability": 0.0})
    return joined.withColumn("kept", uniform(seed, "doc_id") < col("probability"))


def mixing_plan(
    docs: DataFrame,
    targets: Sequence[Target],
    tokens: Column,
    fraction: float,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return each row's sampling decision: ``doc_id``, ``stratum``, ``n_tokens``, ``probability`` and ``kept``.

    In expectation, the sample contains ``fraction`` of all ``tokens`` and matches every target's shares; see ``rake``
    for infeasible targets. Sampling is deterministic given the id and ``seed``, so a rerun selects the same documents.

    Null or negative token counts are treated as 0, and strata without tokens are not sampled. Rows with the same id,
    including null, share one random value. Documents are never split or truncated. An empty input produces no rows,
    and other columns may have any name.
    """
    plan = _draw_sample(docs, targets, tokens, fraction, seed, id_col)
    return plan.select("doc_id", "stratum", "n_tokens", "probability", "kept")


def mix(
    docs: DataFrame,
    targets: Sequence[Target],
    tokens: Column,
    fraction: float,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the input rows selected by ``mixing_plan``, unchanged. With few strata, no text is shuffled."""
    return (
        _draw_sample(docs, targets, tokens, fraction, seed, id_col)
        .filter("kept")
        .select("row.*")
    )
