"""Test approximate aggregates against exact counts, and models against holdout data."""

import math
import random
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpulse.catalog import ESTIMATES, MODELS
from fleetpulse.functions.columns import alias_columns
from fleetpulse.functions.times import timestamp_literal, shift_time
from fleetpulse.jobs import active_displays
from fleetpulse.models import (
    anomalies,
    load_profiles,
    outage_risk,
    ticket_breach,
    zone_forecast,
)
from fleetpulse.plans import estimates
from fleetpulse.sources import landed
from fleetpulse.sql import load_statement
from tests.builders import (
    time_at,
    make_telemetry_row,
    make_telemetry_rows,
    read_documents,
    collect_sorted_rows,
    make_ticket,
)
from tests.comparison import query_name, run_sql
from tests.messy_fleet import END_TIME


def area_under_roc(predictions: pd.DataFrame, label_col: str) -> float:
    labeled = predictions.dropna(subset=label_col)
    is_positive = labeled[label_col].astype(bool)
    margins = (
        labeled.risk[is_positive].to_numpy()[:, None]
        - labeled.risk[~is_positive].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize(
    "query", [*ESTIMATES.values(), *MODELS.values()], ids=query_name
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", MODELS.values(), ids=query_name)
def test_single_row_is_scored_despite_insufficient_training_data(spark, land, query):
    assert (
        len(
            query(
                spark,
                land(
                    raw_telemetry=make_telemetry_rows([0]),
                    tickets=[make_ticket("T-1", time_at(0))],
                ),
            ).collect()
        )
        == 1
    )


def test_active_displays_are_estimated_from_sketches_of_overlapping_loads(spark, out):
    report_date = F.date_add(
        F.lit(time_at(0).date()), (F.col("id") % 20 * 2).cast("int")
    )
    display_id = F.pmod(F.xxhash64("id"), F.lit(30_000))
    activity_df = spark.range(90_000).select(
        "id", (F.col("id") % 3).alias("id_empresa"), report_date.alias("report_date")
    )
    activity_df = activity_df.withColumn("id_display", display_id)
    active_displays.update_sketches(activity_df.where("id < 60000"), out)
    sketches_df = active_displays.update_sketches(activity_df.where("id >= 30000"), out)
    result_rows = active_displays.estimate_trailing_counts(sketches_df).collect()
    activity_pdf = activity_df.toPandas()
    assert len(result_rows) == 4 * 20
    for company_id, end_date, *counts in result_rows:
        company_pdf = (
            activity_pdf
            if company_id is None
            else activity_pdf[activity_pdf.id_empresa == company_id]
        )
        for window_days, count in zip(active_displays.TRAILING_WINDOW_DAYS, counts):
            window_pdf = company_pdf[
                company_pdf.report_date.between(
                    end_date - timedelta(window_days - 1), end_date
                )
            ]
            assert count == pytest.approx(window_pdf.id_display.nunique(), rel=0.05)


def test_percentile_rank_error_is_within_half_a_percent(spark, medium_dir):
    metrics_pdf = (
        run_sql(load_statement("metric_values"), medium_dir)
        .to_pandas()
        .query("metric_value >= 0")
    )
    result_rows = estimates.approx_metric_percentiles(spark, medium_dir).collect()
    assert len(result_rows) == metrics_pdf.groupby(["id_empresa", "metric"]).ngroups + 4
    for row in result_rows:
        group_pdf = metrics_pdf[
            (metrics_pdf.metric == row.metric)
            & ((metrics_pdf.id_empresa == row.id_empresa) | (row.id_empresa is None))
        ]
        assert (row.value_count, row.above_limit) == (
            len(group_pdf),
            group_pdf.above.sum(),
        )
        for name, quantile in estimates.PERCENTILES.items():
            ranks = np.flatnonzero(np.sort(group_pdf.metric_value) == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(group_pdf)).min()
                <= 0.005 * len(group_pdf) + 1
            )


def test_frequent_names_are_found_when_cardinality_exceeds_sketch_size(spark):
    common_name = F.concat(F.lit("common "), F.floor(F.sqrt(F.col("id") / 100)))
    name = F.when(F.col("id") % 10 == 0, common_name).when(
        F.col("id") % 10 > 1, F.col("id").cast("string")
    )
    names_df = spark.range(300_000, numPartitions=5).select(name.alias("nome"))
    exact_counts = Counter(names_df.toPandas().nome.dropna())
    total = exact_counts.total()
    estimated_counts = {
        name: (count, row_count)
        for name, count, row_count in estimates.estimate_frequent_names(
            names_df
        ).collect()
    }
    assert (
        estimated_counts.keys()
        >= {name for name, count in exact_counts.items() if count > 0.002 * total}
        != set()
    )
    for name, (count, reported_total) in estimated_counts.items():
        assert (
            exact_counts[name] >= 0.001 * total
            and abs(count - exact_counts[name]) <= 0.001 * total
            and reported_total == total
        )


def test_outage_risk_meets_auc_threshold_on_holdout(spark, medium_dir, out):
    scored_df = outage_risk.outage_risk_model(spark, medium_dir, out)
    labels = run_sql(load_statement("outage_warnings"), medium_dir).to_pylist()
    assert collect_sorted_rows(
        scored_df, "id_display", "minute_ts", "outage_soon"
    ) == sorted(tuple(row.values()) for row in labels)
    scored_pdf = scored_df.toPandas()
    auc = area_under_roc(scored_pdf, "outage_soon")
    assert scored_pdf.risk.between(0, 1).all() and auc >= 0.68
    assert read_documents(out)[0]["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_outage_risk_does_not_leak_future_data(spark, messy, land):
    def predict_risks(rows):
        scored_df = outage_risk.outage_risk_model(spark, land(raw_telemetry=rows))
        return [
            risk
            for _, minute, _, risk in collect_sorted_rows(scored_df)
            if minute < END_TIME - timedelta(hours=2)
        ]

    last_hour = END_TIME.strftime("%d-%m-%Y %H")
    rows = messy["raw_telemetry"]
    overrides = {"latencia": 999.0, "id_zona": 9}
    perturbed_rows = [
        row | overrides if last_hour in (row["data_hora"] or "") else row
        for row in rows
    ]
    assert predict_risks(perturbed_rows) == pytest.approx(predict_risks(rows), abs=1e-6)


def test_ticket_breach_risk_meets_auc_threshold_on_holdout(spark, medium_dir, out):
    scored_df = ticket_breach.ticket_breach_model(spark, medium_dir, out)
    labels = run_sql(load_statement("recent_breaches"), medium_dir).to_pylist()
    assert collect_sorted_rows(scored_df, "issue_key", "breached") == sorted(
        tuple(row.values()) for row in labels
    )
    scored_pdf = scored_df.toPandas()
    auc = area_under_roc(scored_pdf, "breached")
    assert scored_pdf.risk.between(0, 1).all() and auc >= 0.72
    assert read_documents(out)[0]["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_tickets_resolved_after_cutoff_are_excluded_from_training(spark, land):
    training_tickets = [
        make_ticket(f"Q-{n}", time_at(n), time_at(n + 5)) for n in range(8)
    ]
    rows = [
        *training_tickets,
        make_ticket("slow", time_at(0), time_at(0, day=20)),
        make_ticket("new", time_at(0, day=30)),
    ]
    assert collect_sorted_rows(
        ticket_breach.score_holdout(landed.tickets(spark, land(tickets=rows)))
    ) == [("new", None, 0.1)]


def test_load_clusters_are_compact_and_assign_displays_to_nearest_centroid(
    spark, medium_dir
):
    displays_pdf = (
        load_profiles.display_load_clusters(spark, medium_dir)
        .toPandas()
        .sort_values("id_display")
    )
    expected_pdf = (
        run_sql(load_statement("mean_loads"), medium_dir)
        .to_pandas()
        .sort_values("id_display")
    )
    np.testing.assert_allclose(displays_pdf[expected_pdf.columns], expected_pdf)
    features = displays_pdf[list(load_profiles.LOAD_FEATURES)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(displays_pdf.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == displays_pdf.cluster_id).mean() >= 0.98
    assert (
        squared_distances[
            np.arange(len(scaled_features)), displays_pdf.cluster_id
        ].sum()
        <= (scaled_features.to_numpy() ** 2).sum() / 2
    )


def test_anomalies_are_scored_against_per_display_baseline(spark, land):
    rng = random.Random(2)
    baselines = {1: 8.0, 2: 40.0}
    rows = [
        make_telemetry_row(time_at(m), d, cpu_percentual=rng.gauss(baseline, 2))
        for d, baseline in baselines.items()
        for m in range(200)
    ]
    rows += [
        make_telemetry_row(time_at(200), display_id, cpu_percentual=42.0)
        for display_id in baselines
    ]
    rows += [make_telemetry_row(time_at(201), 2, latencia=300.0, cpu_percentual=40.0)]
    rows += [make_telemetry_row(time_at(201), latencia=-1.0, cpu_percentual=None)]
    scored_df = anomalies.telemetry_anomaly_scores(spark, land(raw_telemetry=rows))
    assert scored_df.count() == len(rows)
    assert collect_sorted_rows(
        scored_df.where("is_anomaly"),
        "id_display",
        "minute_ts",
        "measure",
        "missed_by_limits",
    ) == [
        (1, time_at(200), "cpu_percentual", True),
        (2, time_at(201), "latencia", False),
    ]


def test_skewed_latency_and_daily_temperature_cycles_are_fully_scored_with_few_false_positives(
    spark, land
):
    rng = random.Random(3)

    def make_baseline_row(minute: int, display_id: int) -> dict:
        temperature = (
            45 + 25 * max(math.sin(minute * math.pi / 720), 0) ** 3 + rng.gauss(0, 1)
        )
        return make_telemetry_row(
            time_at(minute),
            display_id,
            temperatura_atual=temperature,
            latencia=rng.lognormvariate(2.5, 0.8),
        )

    rows = [make_baseline_row(minute, 1) for minute in range(-2, 5_000)] + [
        make_baseline_row(0, 2)
    ]
    rows += [
        make_telemetry_row(time_at(-3), 1, cpu_percentual=45.0),
        make_telemetry_row(time_at(1), 2, cpu_percentual=45.0),
    ]
    scored_pdf = anomalies.telemetry_anomaly_scores(
        spark, land(raw_telemetry=rows)
    ).toPandas()
    is_injected = scored_pdf.measure == "cpu_percentual"
    assert (
        scored_pdf.anomaly_score.count() == len(rows)
        and scored_pdf.is_anomaly[is_injected].sum() == 2
    )
    assert scored_pdf.is_anomaly[~is_injected].mean() < 0.001


def simulate_activity(
    spark, days: range, outlier_day: int | None = None
) -> SimpleNamespace:
    """Simulate single-display zones, each with a constant daily downtime plus noise."""
    zone_id, day = F.col("id"), F.col("day")
    noise = F.pmod(F.xxhash64(zone_id, day), 200) + F.when(
        day == outlier_day, 900
    ).otherwise(0)
    zone_days_df = spark.range(400).withColumn("day", F.explode(F.lit(list(days))))
    columns = alias_columns(
        id_zona=zone_id,
        id_display=zone_id,
        first_minute=shift_time(timestamp_literal(time_at(0)), day, timedelta(days=1)),
    )
    downtime = (zone_id % 20 * 15 + noise).alias("downtime_min")
    return SimpleNamespace(
        stretches=zone_days_df.select(*columns, downtime),
        end=timestamp_literal(time_at(0, days[-1])),
    )


def test_forecast_uses_full_history_and_prediction_interval_has_expected_coverage(
    spark, empty_dir
):
    tickets_df = landed.tickets(spark, empty_dir)
    scenarios = (range(230), None), (range(230), 29), (range(244), None)
    baseline_df, perturbed_df, extended_df = (
        zone_forecast.predict_zone_loss(simulate_activity(spark, *scenario), tickets_df)
        for scenario in scenarios
    )
    mean_forecasts = [
        df.where("origin = 0").agg(F.avg("forecast")).first()[0]
        for df in (baseline_df, perturbed_df)
    ]
    assert abs(mean_forecasts[0] - mean_forecasts[1]) > 1e-3
    evaluation_df = zone_forecast.with_prediction_intervals(baseline_df).join(
        extended_df.where("origin = 14").select("id_zona", "actual"), "id_zona"
    )
    assert (
        0.72
        <= evaluation_df.toPandas()
        .eval("lower_availability <= actual <= upper_availability")
        .mean()
        <= 0.88
    )
