"""Drift detection jobs that compare new traffic with the model's training traffic from before ``boundary``."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.operators import cleaning, drift, features
from flowwarden.plans.periods import NEW_TRAFFIC_START_DATE, is_before
from flowwarden.plans.preparation import feature_matrix
from flowwarden.plans.serving import align_request_features
from flowwarden.schema import BASE_FEATURES
from flowwarden.session import map_concurrently
from flowwarden.sources import files
from flowwarden.sources.tables import create_local_df, read_table
from flowwarden.sources.workspace import (
    resolve_output_folder,
    checkpoint_df,
    repartition_small_scan,
    stage,
)


def _with_period_flag(flows: DataFrame, boundary: str) -> DataFrame:
    return flows.filter("flow_start IS NOT NULL").withColumn(
        "is_current", ~is_before("flow_start", boundary)
    )


def _read_raw_flows(spark: SparkSession, data_dir: str, boundary: str) -> DataFrame:
    return repartition_small_scan(
        _with_period_flag(
            features.assemble_features(
                read_table(spark, data_dir, "flows"), "flow_start"
            ),
            boundary,
        )
    )


def ks_feature_drift(
    spark: SparkSession, data_dir: str, boundary: str = NEW_TRAFFIC_START_DATE
) -> DataFrame:
    """Test every base feature of the raw flows for drift, with the exact Kolmogorov-Smirnov statistic."""
    return drift.named(drift.ks_tests(_read_raw_flows(spark, data_dir, boundary)))


def approx_ks_drift(
    spark: SparkSession, data_dir: str, boundary: str = NEW_TRAFFIC_START_DATE
) -> DataFrame:
    """Estimate every base feature's Kolmogorov-Smirnov statistic to within 0.01 in a single scan."""
    return drift.named(drift.approximate_ks(_read_raw_flows(spark, data_dir, boundary)))


def psi_feature_drift(
    spark: SparkSession, data_dir: str, boundary: str = NEW_TRAFFIC_START_DATE
) -> DataFrame:
    """Compute every base feature's population stability index, binned by the reference period's deciles."""
    return drift.named(
        drift.population_stability(_read_raw_flows(spark, data_dir, boundary))
    )


def daily_drift_decision(
    spark: SparkSession, data_dir: str, boundary: str = NEW_TRAFFIC_START_DATE
) -> DataFrame:
    """Test each day of new traffic for drift separately and flag the days that require retuning."""
    flow_date = F.expr("IF(is_current, date(flow_start), NULL) AS flow_date")
    flows_df = _read_raw_flows(spark, data_dir, boundary).select("features", flow_date)
    return drift.decisions_by_period(flows_df, "flow_date", len(BASE_FEATURES))


def serving_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for training-serving skew by comparing the distributions of request and training features."""
    training_df = feature_matrix(spark, data_dir).select("features")
    serving_df = align_request_features(spark, data_dir).select(
        F.col("features").cast("array<float>")
    )
    return drift.named(
        drift.ks_tests(
            drift.sides(*map_concurrently(spark, stage, [training_df, serving_df]))
        )
    )


def assess_periods(
    spark: SparkSession,
    data_dir: str,
    report_path: str,
    boundary: str,
    limit: float,
    matrix: DataFrame | None = None,
) -> drift.DriftReport:
    """Compare the cleaned flows' model features before and after ``boundary`` and write the JSON drift report.

    Cleaning is skipped if a materialized feature ``matrix`` with a ``flow_start`` column is provided.
    """
    if matrix is None or "flow_start" not in matrix.columns:
        cleaned_df = cleaning.clean(read_table(spark, data_dir, "flows"), "flow_start")
        matrix = checkpoint_df(
            features.build_training_features(cleaned_df).select(
                "features", "flow_start"
            )
        )
    report = drift.assess(_with_period_flag(matrix, boundary), limit)
    files.write_json(spark, report_path, asdict(report))
    return report


def drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boundary: str = NEW_TRAFFIC_START_DATE,
    drift_share: float = drift.DRIFTED_SHARE,
) -> DataFrame:
    """Check the cleaned dataset for drift, write the report, and return the ten largest feature shifts."""
    report_path = f"{resolve_output_folder(spark, 'drift', out_dir)}/drift.json"
    report = asdict(assess_periods(spark, data_dir, report_path, boundary, drift_share))
    return create_local_df(
        spark,
        [{**report, **shift} for shift in report["largest_shifts"]],
        "feature string, place int, ks_statistic double, p_value double, "
        "drifted_count int, drifted_share double, dataset_drift boolean",
    )
