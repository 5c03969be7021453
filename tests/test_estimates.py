"""Test that sketches, samples and predictions match exact results within their stated error bounds."""

import logging
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, rand

from cellreach.functions import cells
from cellreach.operators import estimates as operators
from cellreach.operators import prediction
from cellreach.plans import estimates
from cellreach.plans.hotspots_sql import SCAN_HOTSPOT_PAGES
from cellreach.plans.inputs import AS_OF, Inputs
from cellreach.plans.inputs_sql import COVERED, SHARED_CTES
from tests.support import read_table, records, rows, run_sql


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path of a dataset large enough that sketches are approximate and samples exclude some cells."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def surveyed(large_dir):
    from_clause = (
        "region_cells JOIN signals USING (h3_index) JOIN last_probes USING (h3_index)"
    )
    return run_sql(
        f"{SHARED_CTES} SELECT region, population, last_seen, {COVERED} AS covered FROM {from_clause}",
        large_dir,
    ).to_pandas()


def test_approx_cells_probed_is_within_tolerance(spark, large_dir):
    daily_probes = defaultdict(list)
    for row in read_table(large_dir, "mappers_updates"):
        if row["h3_index"] is not None:
            daily_probes[row["update_time"].date()].append(
                (row["h3_index"], row["mappers_coverage"])
            )
    result = rows(estimates.approx_cells_probed(spark, large_dir))
    assert [row[:2] for row in result] == sorted(
        (day, len(probes)) for day, probes in daily_probes.items()
    )
    for day, _, *approx_counts in result:
        week_probes = [
            probe
            for offset in range(7)
            for probe in daily_probes.get(day - timedelta(offset), ())
        ]
        exact_counts = [
            len(dict(probes))
            for probes in (
                daily_probes[day],
                [probe for probe in daily_probes[day] if probe[1]],
                week_probes,
            )
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_staleness_quantiles_are_within_rank_error(spark, large_dir, surveyed):
    result = rows(estimates.approx_staleness_quantiles(spark, large_dir))
    assert {region for region, *_ in result} == {*surveyed.region, "total"}
    for region, count, max_age, *quantiles in result:
        ages = (
            AS_OF
            - surveyed.last_seen[(surveyed.region == region) | (region == "total")]
        ) / timedelta(days=1)
        assert (count, max_age) == (len(ages), pytest.approx(ages.max()))
        for probability, age in zip((0.5, 0.9, 0.99), quantiles):
            assert (ages < age - 1e-12).mean() <= probability + 0.005 and (
                ages <= age + 1e-12
            ).mean() >= probability - 0.005
            assert (abs(ages - age) < 1e-12).any()


def test_approx_crowded_cells_are_within_error_bounds(spark, large_dir):
    entries = run_sql(
        f"SELECT crawl_time, location_hex FROM ({SCAN_HOTSPOT_PAGES}) WHERE location_hex != ''",
        large_dir,
    )
    exact_counts = Counter(tuple(entry.values()) for entry in entries.to_pylist())
    crawl_totals = Counter(entries["crawl_time"].to_pylist())
    result = {
        (crawl, cell): counts
        for crawl, cell, *counts in rows(
            estimates.approx_crowded_cells(spark, large_dir)
        )
    }
    assert (
        result.keys()
        >= {
            key
            for key, count in exact_counts.items()
            if count >= 0.002 * crawl_totals[key[0]]
        }
        != set()
    )
    for key, (total, estimate) in result.items():
        assert total == crawl_totals[key[0]] and exact_counts[
            key
        ] >= 0.001 * total >= abs(estimate - exact_counts[key])


def test_finds_frequent_cells_when_cardinality_exceeds_sketch_capacity(spark):
    cell_expr = "CASE WHEN id % 500 = 0 THEN 'crowded' WHEN id % 1100 = 1 THEN 'busy' ELSE string(id) END"
    entries_df = spark.range(500_000).selectExpr(
        "timestamp_seconds(0) AS crawl_time", f"{cell_expr} AS location_hex"
    )
    ((cell, estimate),) = rows(
        operators.find_frequent_cells(entries_df, 0.002), "h3_index", "entries_estimate"
    )
    assert cell == "crowded" and abs(estimate - 1000) <= 500


def test_sampled_coverage_is_within_tolerance(spark, large_dir, surveyed):
    result = rows(estimates.estimate_coverage_from_sample(spark, large_dir))
    assert len(result) == 4 and max(row[1] for row in result) > 2000
    for region, frame_size, total, sample_size, estimate in result:
        eligible = surveyed[(surveyed.region == region) & (surveyed.population > 0)]
        assert (frame_size, total, sample_size) == (
            len(eligible),
            eligible.population.sum(),
            min(len(eligible), 2000),
        )
        assert estimate == pytest.approx(
            100 * eligible.population[eligible.covered].sum() / total, abs=5
        )


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(5000).selectExpr(
        "'r' AS region", "string(id) AS h3_index", "1 + id % 97 AS population"
    )
    sample = rows(operators.sample_cells(df, 200, seed=1), "h3_index", "weight")
    assert sample == rows(
        operators.sample_cells(df.orderBy(rand(3)).repartition(3), 200, seed=1),
        "h3_index",
        "weight",
    )
    assert sample != rows(operators.sample_cells(df, 200, seed=2), "h3_index", "weight")
    assert sum(weight for _, weight in sample) == pytest.approx(5000 * 49, rel=0.2)


def test_holdout_predictions_meet_auc_and_calibration_thresholds(
    spark, large_dir, caplog
):
    with caplog.at_level(logging.INFO, "cellreach"):
        scores = pd.DataFrame(
            records(estimates.predict_unsurveyed_coverage(spark, large_dir))
        )
    grid_cells, probed_cells = (
        {row["h3_index"] for row in read_table(large_dir, name)}
        for name in ("population_grid", "mappers_updates")
    )
    holdout, unsurveyed = (
        scores[scores.cell_set == name] for name in ("holdout", "unsurveyed")
    )
    assert set(holdout.h3_index) == {
        cell for cell in grid_cells & probed_cells if int(cell, 16) >> 21 & 7 == 3
    }
    assert (
        set(unsurveyed.h3_index) == grid_cells - probed_cells
        and unsurveyed.label.isna().all()
    )
    assert scores.probability.between(0, 1).all()

    labels = holdout.label.astype(bool)
    auc = (holdout.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert auc >= 0.72 and abs(holdout.probability.mean() - labels.mean()) <= 0.04
    assert float(caplog.text.split("roc_area=")[1].split(",")[0]) == pytest.approx(
        auc, abs=0.005
    )
    assert "the uplink model converged" in caplog.text


def test_raises_when_model_does_not_converge(spark, data_dir, monkeypatch):
    monkeypatch.setattr(prediction, "_MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        estimates.predict_unsurveyed_coverage(spark, data_dir)


def test_holdout_labels_do_not_leak_into_scores(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    is_holdout = (
        cells.get_digit(cells.hex_to_long("h3_index"), 8) == prediction.HOLDOUT_DIGIT
    )
    flipped_df = inputs.signals().withColumn(
        "mappers_coverage", col("mappers_coverage") != is_holdout
    )
    original_scores, flipped_scores = (
        dict(
            rows(
                prediction.score_cells(inputs.read("population_grid"), signals_df),
                "h3_index",
                "probability",
            )
        )
        for signals_df in (inputs.signals(), flipped_df)
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-9)
