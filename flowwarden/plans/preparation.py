"""Jobs that turn typed flow records into model input: validation, cleaning, features, splitting and scaling."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from flowwarden.operators import cleaning, features, scaling, splitting, validation
from flowwarden.plans.periods import NEW_TRAFFIC_START_DATE, is_before
from flowwarden.schema import DERIVED_COLUMNS, MEASURE_COLUMNS
from flowwarden.sources import datasets, files
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import read_table
from flowwarden.sources.workspace import resolve_output_folder, stage

_NUMERIC_COLUMNS = ("source_port", *MEASURE_COLUMNS)


def check_label_domain(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count flows per label and flag approved labels. If ``strict``, fail on any unapproved label."""
    flows = read_table(spark, data_dir, "flows")
    if strict:
        validation.require_known_labels(flows)
    return validation.label_domain(flows)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values in each numeric flow column that has any."""
    return validation.count_missing_values(
        read_table(spark, data_dir, "flows"), _NUMERIC_COLUMNS
    )


def validate_leading_rows(
    spark: SparkSession, data_dir: str, rows: int = 50_000
) -> DataFrame:
    """Check labels and nulls in the first ``rows`` records, as a smoke test before a long run."""
    first_records = validation.get_first_records(
        read_table(spark, data_dir, "flows"), rows
    )
    return validation.check_labels_and_nulls(first_records, _NUMERIC_COLUMNS)


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop flows with nulls, infinities or negative durations, deduplicate, and add the binary target."""
    return cleaning.clean(read_table(spark, data_dir, "flows"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows that cleaning keeps or drops, by label and rejection reason."""
    return cleaning.audit_cleaning(read_table(spark, data_dir, "flows"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and attack/benign class balance of the clean dataset."""
    return validation.class_balance(clean_flows(spark, data_dir))


def merge_new_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boundary: str = NEW_TRAFFIC_START_DATE,
) -> DataFrame:
    """Load the clean flows from before ``boundary``, then merge in the rest, skipping duplicates."""
    flows = read_table(spark, data_dir, "flows")
    table = PartTable(spark, resolve_output_folder(spark, "clean-flows", out_dir))
    datasets.merge_load(
        table, flows.filter(is_before("flow_start", boundary)), load_no=1
    )
    datasets.merge_load(
        table, flows.filter(~is_before("flow_start", boundary)), load_no=2
    )
    return table.read().select("record_id", "load_no", "label", "is_attack")


def derive_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven derived features for every flow, including flows that cleaning would drop."""
    flows = read_table(spark, data_dir, "flows")
    return features.with_derived_columns(flows).select("record_id", *DERIVED_COLUMNS)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: 71 finite float32 features, the label and the target for every clean flow."""
    return features.build_training_features(clean_flows(spark, data_dir))


def _build_timestamped_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_training_features(
        cleaning.clean(read_table(spark, data_dir, "flows"), "flow_start")
    )


def label_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clean flows per label: count, share of the total and derived feature means."""
    return features.summarize_by_label(feature_matrix(spark, data_dir))


def _stage_clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(clean_flows(spark, data_dir).drop("features"))


def sample_flows(
    spark: SparkSession, data_dir: str, fraction: float = 0.05
) -> DataFrame:
    """Return a deterministic, exact-size sample of the clean flows for a quick model tournament."""
    return splitting.exact_sample(_stage_clean_labels(spark, data_dir), fraction)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean flows 70/15/15 into train, val and test, preserving the overall attack rate in each."""
    return splitting.stratified(_stage_clean_labels(spark, data_dir))


def holdout_family_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out entire attack families for the test set to measure detection of attacks unseen in training."""
    return splitting.hold_out_families(_stage_clean_labels(spark, data_dir))


def _scale_features(
    spark: SparkSession, data_dir: str, method: str, out_dir: str | None, boundary: str
) -> DataFrame:
    is_train = is_before("flow_start", boundary).alias("is_train")
    matrix = stage(
        _build_timestamped_matrix(spark, data_dir).select(
            "record_id", is_train, "features"
        )
    )
    scaler = scaling.Scaler.fit(method, matrix.filter("is_train"))
    files.write_json(
        spark,
        f"{resolve_output_folder(spark, 'scaler', out_dir)}/{method}.json",
        asdict(scaler),
    )
    return scaler.transform(matrix)


def scale_standard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boundary: str = NEW_TRAFFIC_START_DATE,
) -> DataFrame:
    """Fit a standard scaler (mean and stddev) on flows before ``boundary``, save it, and scale all flows."""
    return _scale_features(spark, data_dir, "standard", out_dir, boundary)


def scale_minmax(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boundary: str = NEW_TRAFFIC_START_DATE,
) -> DataFrame:
    """Fit a min-max scaler on flows before ``boundary``, save it, and scale all flows."""
    return _scale_features(spark, data_dir, "minmax", out_dir, boundary)


def scale_robust(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boundary: str = NEW_TRAFFIC_START_DATE,
) -> DataFrame:
    """Fit a robust scaler (exact median and IQR) on flows before ``boundary``, save it, and scale all flows."""
    return _scale_features(spark, data_dir, "robust", out_dir, boundary)


def approx_robust_scaler(
    spark: SparkSession, data_dir: str, boundary: str = NEW_TRAFFIC_START_DATE
) -> DataFrame:
    """Compute each feature's approximate quartiles in a single pass over the flows before ``boundary``."""
    return scaling.approximate_quartiles(
        _build_timestamped_matrix(spark, data_dir).filter(
            is_before("flow_start", boundary)
        )
    )
