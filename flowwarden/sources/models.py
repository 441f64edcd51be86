"""Load served model versions and their thresholds from the registry tables."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwarden.functions.numeric import is_finite
from flowwarden.operators import aliases
from flowwarden.operators.scoring import Leaf, ServedModel
from flowwarden.session import map_concurrently
from flowwarden.sources.registry import MAX_ALIAS_CHANGES
from flowwarden.sources.tables import collect_bounded, read_table

SERVED_MODEL = "edge"

# Limits the broadcast size per version to about 2,000 full trees of depth 8.
MAX_LEAVES = 500_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelStore(ABC):
    """Resolves aliases to versions and thresholds. Subclasses implement model loading."""

    versions: DataFrame
    alias_log: DataFrame

    @abstractmethod
    def load(self, thresholds: Mapping[int, float]) -> dict[int, ServedModel]:
        """Load the model for each version in ``thresholds``, keyed by version ID."""

    def served(
        self, model_name: str = SERVED_MODEL, alias: str = aliases.CHAMPION
    ) -> ServedModel | None:
        """Load the model for an alias. Log an error and return ``None`` if its version or threshold is missing."""
        alias_df = aliases.resolve_alias(
            self.alias_log.filter(F.col("model_name") == model_name),
            alias,
            "version_id",
        )
        version = alias_df.join(
            aliases.get_version_thresholds(self.versions), "version_id", "left"
        ).first()
        if version is None or version["threshold"] is None:
            reason = (
                "no_alias"
                if version is None
                else version["status"] or "unknown_version"
            )
            log.error(
                "the %s of model %s cannot be served: %s", alias, model_name, reason
            )
            return None
        return self.load({version["version_id"]: version["threshold"]})[
            version["version_id"]
        ]

    def reigns(
        self, model_name: str = SERVED_MODEL
    ) -> list[tuple[datetime, ServedModel | None]]:
        """Return the champion history as chronological (change time, servable model or ``None``) pairs."""
        timeline_df = aliases.champion_timeline(
            self.versions, self.alias_log, model_name
        )
        changes = sorted(
            collect_bounded(timeline_df, MAX_ALIAS_CHANGES, "alias changes"),
            key=itemgetter("changed_at"),
        )
        models = self.load(
            {
                row["version_id"]: row["threshold"]
                for row in changes
                if row["threshold"] is not None
            }
        )
        return [
            (change["changed_at"], models.get(change["version_id"]))
            for change in changes
        ]


@dataclass(frozen=True)
class LeafStore(ModelStore):
    """Model store for boosted trees, backed by a table with one row per leaf."""

    leaves: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "LeafStore":
        return cls(
            *[
                read_table(spark, data_dir, name)
                for name in ("model_versions", "alias_log", "model_leaves")
            ]
        )

    def _leaves_of(self, version_id: int) -> list[Leaf]:
        leaves_df = self.leaves.filter(
            (F.col("version_id") == version_id) & is_finite(F.col("leaf_value"))
        )
        return [
            (
                tuple(
                    tuple(condition)
                    for condition in leaf["conditions"]
                    if condition is not None
                ),
                leaf["leaf_value"],
            )
            for leaf in sorted(
                collect_bounded(leaves_df, MAX_LEAVES, "leaves in a version"),
                key=itemgetter("tree_no", "leaf_no"),
            )
        ]

    def load(self, thresholds: Mapping[int, float]) -> dict[int, ServedModel]:
        leaf_lists = map_concurrently(
            self.leaves.sparkSession, self._leaves_of, thresholds
        )
        return {
            version: ServedModel(version, thresholds[version], leaves)
            for version, leaves in zip(thresholds, leaf_lists)
        }
