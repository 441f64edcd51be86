"""Validation of flow records before cleaning: columns, labels and missing values."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwarden.functions.features import array_from_exprs
from flowwarden.functions.labels import is_approved
from flowwarden.functions.names import quoted
from flowwarden.functions.numeric import constant_array, safe_divide
from flowwarden.operators.quantiles import order_statistics
from flowwarden.schema import LABEL, MANDATORY_COLUMNS
from flowwarden.sources.workspace import checkpoint_df

_LABELS_PER_MESSAGE = 50


class ValidationError(ValueError):
    """Raised when flow data fails validation. ``status`` is a short error code.

    ``offenders`` holds all unknown labels; the list in the message may be truncated.
    """

    def __init__(
        self, status: str, message: str, unknown_labels_df: DataFrame | None = None
    ):
        super().__init__(message)
        self.status = status
        self.offenders = unknown_labels_df


def require_columns(columns: Collection[str]) -> None:
    """Raise ``ValidationError`` if the label or any other mandatory column is missing."""
    if LABEL not in columns:
        raise ValidationError("missing_label", f"there is no {LABEL} column")
    missing = [name for name in MANDATORY_COLUMNS if name not in columns]
    if missing:
        raise ValidationError(
            "missing_columns", f"mandatory columns are absent: {', '.join(missing)}"
        )


def with_column_check(headers: DataFrame) -> DataFrame:
    """Validate each row's ``column_names``, adding ``column_count``, ``missing_columns`` and ``status``."""
    missing = F.array_except(
        constant_array(MANDATORY_COLUMNS, "string"), "column_names"
    )
    status = F.when(F.array_contains(missing, LABEL), "missing_label")
    return headers.withColumns(
        {
            "column_count": F.size("column_names"),
            "missing_columns": F.array_join(missing, ","),
            "status": status.when(F.size(missing) > 0, "missing_columns").otherwise(
                "ok"
            ),
        }
    )


def require_known_labels(flows: DataFrame) -> None:
    """Raise ``ValidationError`` listing the unknown labels if any non-null label is not an approved family."""
    unknown_labels_df = (
        flows.select("label").distinct().filter(~is_approved(F.col("label")))
    )
    if reported_labels := [
        row[0] for row in unknown_labels_df.orderBy("label").take(_LABELS_PER_MESSAGE)
    ]:
        raise ValidationError(
            "unknown_label",
            f"{unknown_labels_df.count()} unknown labels, first {reported_labels}",
            checkpoint_df(unknown_labels_df),
        )


def label_domain(flows: DataFrame) -> DataFrame:
    """Return each non-null label with its row count, its lowest record id and whether it is approved."""
    return (
        flows.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(
            F.count("*").alias("flow_count"),
            F.min("record_id").alias("first_record_id"),
        )
        .withColumn("approved", is_approved(F.col("label")))
    )


def count_missing_values(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, NaN and infinite values per numeric column in one scan, omitting columns that have none."""
    values = array_from_exprs(f"double({quoted(name)})" for name in columns)
    return (
        flows.select(F.posexplode(values).alias("position", "value"))
        .groupBy("position")
        .agg(
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count_if(isnan(value)) AS nan_count"),
            F.expr("count_if(abs(value) = double('inf')) AS infinite_count"),
            F.expr("count(*) AS total_rows"),
        )
        .filter("null_count + nan_count + infinite_count > 0")
        .select(
            F.get(constant_array(columns, "string"), "position").alias("column_name"),
            "*",
        )
        .drop("position")
    )


def get_first_records(flows: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` records with the lowest ids.

    The cutoff id is computed from the id column alone and pushed down as a scan filter. A sorted limit would
    send ``count`` full records from every partition to a single task.
    """
    ids_df = flows.select("record_id")
    cutoff_id = order_statistics(
        ids_df, [], "record_id", {"last": f"least({count}, n_total)"}
    ).first()["last"]
    return flows.filter(F.col("record_id") <= F.lit(cutoff_id))


def check_labels_and_nulls(flows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of labels and nulls. ``passed`` is true if there are no unknown labels."""
    null_flags = [
        F.expr(f"bool_or({quoted(name)} IS NULL)").alias(name) for name in columns
    ]
    per_label_df = flows.groupBy("label").agg(
        F.count("*").alias("_rows"), F.max("record_id").alias("_last"), *null_flags
    )
    overall_null_flags = array_from_exprs(
        f"bool_or({quoted(name)})" for name in columns
    )
    return per_label_df.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("sample_rows"),
        F.max("_last").alias("last_record_id"),
        F.count("label").alias("distinct_labels"),
        F.count_if(~is_approved(F.col("label"))).alias("unknown_labels"),
        F.size(F.filter(overall_null_flags, lambda has_null: has_null)).alias(
            "columns_with_nulls"
        ),
    ).withColumn("passed", F.col("unknown_labels") == 0)


def class_balance(cleaned_flows: DataFrame) -> DataFrame:
    """Return one row with the total record count and the count and percentage of each class."""
    counts_df = cleaned_flows.selectExpr(
        "count(*) AS total_records",
        "count_if(is_attack = 1) AS attacks",
        "count_if(is_attack = 0) AS benign",
    )
    pct_to_count_col = {"attack_pct": "attacks", "benign_pct": "benign"}
    return counts_df.withColumns(
        {
            pct_col: safe_divide(100 * F.col(count_col), F.col("total_records"))
            for pct_col, count_col in pct_to_count_col.items()
        }
    )
