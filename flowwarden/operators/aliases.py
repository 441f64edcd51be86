"""Resolve model aliases and decision thresholds from the registry's version and alias logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwarden.functions.jsontext import find_member, parse_members
from flowwarden.functions.numeric import parse_number

CHAMPION = "champion"
CHALLENGER = "challenger"
THRESHOLD_TAG = "decision_threshold"


def current(alias_log_df: DataFrame) -> DataFrame:
    """Return the latest change for each alias that is currently set."""
    latest_change = F.max_by(
        F.struct("version_id", "change_id", "changed_at"), "change_id"
    ).alias("last")
    aliases_df = alias_log_df.groupBy("model_name", "alias_name").agg(latest_change)
    return aliases_df.select("model_name", "alias_name", "last.*").filter(
        "version_id IS NOT NULL"
    )


def resolve_alias(alias_log_df: DataFrame, alias: str, output_column: str) -> DataFrame:
    """Return ``model_name`` and, in ``output_column``, the version that the alias currently points to."""
    current_df = current(alias_log_df.filter(F.col("alias_name") == alias))
    return current_df.select("model_name", F.col("version_id").alias(output_column))


def get_version_thresholds(versions_df: DataFrame) -> DataFrame:
    """Return each version's ``threshold`` and a ``status`` flagging it if missing or invalid. No default is applied."""
    tags_df = versions_df.select(
        "version_id",
        find_member(parse_members(F.col("tags")), THRESHOLD_TAG).alias("tag"),
    )
    parsed_df = tags_df.withColumn(
        "threshold", F.coalesce("tag.number", parse_number(F.col("tag.text")))
    )
    status_sql = """CASE WHEN threshold IS NOT NULL THEN 'ok'
                     WHEN tag.filled THEN 'invalid_threshold' ELSE 'missing_threshold' END AS status"""
    return parsed_df.selectExpr("version_id", status_sql, "threshold")


def resolve(versions_df: DataFrame, alias_log_df: DataFrame) -> DataFrame:
    """Resolve each model's champion and challenger to a version and threshold, or the reason it cannot be served."""
    alias_names = F.explode(F.lit([CHAMPION, CHALLENGER])).alias("alias_name")
    return (
        versions_df.select("model_name")
        .distinct()
        .select("model_name", alias_names)
        .join(current(alias_log_df), ["model_name", "alias_name"], "left")
        .join(get_version_thresholds(versions_df), "version_id", "left")
        .selectExpr(
            "model_name",
            "alias_name",
            "version_id",
            "IF(version_id IS NULL, 'no_alias', coalesce(status, 'unknown_version')) AS status",
            "threshold",
        )
    )


def champion_timeline(
    versions_df: DataFrame, alias_log_df: DataFrame, model_name: str
) -> DataFrame:
    """Return the model's champion and its threshold as of each ``changed_at``; either may be null.

    ``change_id`` determines precedence, so a change timestamped before its predecessor permanently supersedes it.
    """
    changes_df = alias_log_df.filter(
        (F.col("model_name") == model_name) & (F.col("alias_name") == CHAMPION)
    )
    window = Window.partitionBy("model_name").orderBy("changed_at")
    effective_df = changes_df.select(
        "changed_at",
        F.max_by("version_id", "change_id").over(window).alias("version_id"),
    )
    return (
        effective_df.distinct()
        .join(get_version_thresholds(versions_df), "version_id", "left")
        .drop("status")
    )


def get_rollback_targets(versions_df: DataFrame, alias_log_df: DataFrame) -> DataFrame:
    """Return the rollback target and its threshold for each model with a champion.

    The target is the previous champion, or the current one if there is no previous champion.
    """
    changes_df = alias_log_df.filter(F.col("alias_name") == CHAMPION)
    current_champion = F.max_by("version_id", "change_id").over(
        Window.partitionBy("model_name")
    )
    previous_champion_sql = "max_by(version_id, change_id) FILTER (WHERE version_id != champion_before) AS previous"
    return (
        changes_df.withColumn("champion_before", current_champion)
        .filter("champion_before IS NOT NULL")
        .groupBy("model_name", "champion_before")
        .agg(F.expr(previous_champion_sql))
        .withColumn("version_id", F.coalesce("previous", "champion_before"))
        .join(get_version_thresholds(versions_df), "version_id", "left")
        .selectExpr(
            "model_name",
            "champion_before",
            "version_id AS champion_after",
            "previous IS NOT NULL AS rolled_back",
            "threshold",
        )
    )
