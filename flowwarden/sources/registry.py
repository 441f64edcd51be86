"""Model registry backed by append-only tables of immutable versions, alias changes and promotion decisions."""

from collections import Counter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowwarden.config import Policy
from flowwarden.functions.clock import timestamp_ntz_literal, to_micros, utc_now
from flowwarden.operators import aliases, promotion
from flowwarden.operators.joins import lookup
from flowwarden.operators.ordering import with_row_numbers
from flowwarden.sources.parts import PartTable
from flowwarden.sources.tables import SCHEMAS, collect_bounded, create_local_df
from flowwarden.sources.workspace import checkpoint_df

MAX_ALIAS_CHANGES = 100_000

_IMPORTED_TAG = "adopted"


class RegistryError(ValueError):
    """Raised when a change would leave the registry inconsistent."""


class Registry:
    """A model registry stored under one folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = PartTable(
            spark, f"{path}/model_versions", SCHEMAS["model_versions"]
        )
        self.alias_log = PartTable(spark, f"{path}/alias_log", SCHEMAS["alias_log"])
        self.decisions = PartTable(spark, f"{path}/decisions")

    def adopt(self, versions_df: DataFrame, alias_log_df: DataFrame) -> "Registry":
        """Sync this registry from the source tables by importing missing versions and alias changes.

        Fails without making changes if the registry was not initialized by an import, or if a new version's ID
        is already used by a different version. Imported alias changes are appended after local ones.
        """
        first_part = next(iter(self.versions.parts()), None)
        if first_part and first_part.name != _IMPORTED_TAG:
            raise RegistryError(
                f"{self.versions.path} has a history of its own and cannot adopt another"
            )
        if not self.alias_log.holds(_IMPORTED_TAG):
            self.versions.append(versions_df, _IMPORTED_TAG)
            self.alias_log.append(alias_log_df, _IMPORTED_TAG)
            return self

        missing_df = checkpoint_df(versions_df.subtract(self.versions.read()))
        if conflict := missing_df.join(
            self.versions.read(), "version_id", "left_semi"
        ).first():
            raise RegistryError(
                f"version {conflict['version_id']} is another one in {self.versions.path}"
            )
        if not missing_df.isEmpty():
            self.versions.append(missing_df)

        history = self._history()
        existing_counts = Counter(change[1:] for change in history)
        new_changes = []
        for change in sorted(
            collect_bounded(alias_log_df, MAX_ALIAS_CHANGES, "alias changes")
        ):
            existing_counts[change[1:]] -= 1
            new_changes += [change.asDict()] if existing_counts[change[1:]] < 0 else []
        self._log_changes(new_changes, history)
        return self

    def register(self, runs_df: DataFrame) -> DataFrame:
        """Create a version for each unregistered run, numbered per model in ``started_at`` order.

        ``runs_df`` must have ``run_id``, ``model_name``, ``started_at`` and a ``tags`` map. Returns the newly
        registered runs with their ``version_no`` and ``version_id``.
        """
        existing_df = self.versions.read()
        new_runs_df = lookup(
            runs_df, existing_df.select("run_id").distinct(), ["run_id"], "left_anti"
        )
        new_runs_df = checkpoint_df(
            new_runs_df.withColumn("started_us", to_micros("started_at"))
        )
        sort_keys = ["started_us", "run_id"]
        model_ranks_df = with_row_numbers(
            new_runs_df, ["model_name"], sort_keys, "in_model"
        )
        global_ranks_df = with_row_numbers(
            new_runs_df.select(sort_keys), [], sort_keys, "overall"
        ).drop("started_us")
        max_versions_df = existing_df.groupBy("model_name").agg(
            F.max("version_no").alias("last_no")
        )
        max_version_id = existing_df.agg(F.max("version_id")).first()[0] or 0
        new_versions_df = checkpoint_df(
            lookup(model_ranks_df, max_versions_df, ["model_name"], "left")
            .join(global_ranks_df, "run_id")
            .selectExpr(
                *runs_df.columns,
                "int(coalesce(last_no, 0) + in_model) AS version_no",
                f"{max_version_id}L + overall AS version_id",
            )
        )

        now = utc_now()
        audit_tags = F.expr(
            f"map('run_id', string(run_id), 'registered_at', '{now.isoformat()}')"
        )
        tags = F.to_json(F.map_concat("tags", audit_tags)).alias("tags")
        created_at = timestamp_ntz_literal(now).alias("created_at")
        self.versions.append(
            new_versions_df.select(
                "version_id", "model_name", "version_no", "run_id", created_at, tags
            )
        )
        return new_versions_df

    def set_aliases(self, targets: dict[tuple[str, str], int | None]) -> None:
        """Point each (model, alias) at a version, or at ``None`` to remove it, in one atomic write.

        Aliases that already match their target are skipped, so the call is idempotent.
        """
        history, now = self._history(), utc_now()
        current_aliases = {
            (change["model_name"], change["alias_name"]): change["version_id"]
            for change in history
        }
        changes = [
            {
                "changed_at": now,
                "model_name": model,
                "alias_name": alias,
                "version_id": version,
            }
            for (model, alias), version in targets.items()
            if current_aliases.get((model, alias)) != version
        ]
        self._log_changes(changes, history)

    def point(self, model_name: str, alias: str, version_id: int | None) -> None:
        """Point an alias at a registered version of the model, or remove it if ``version_id`` is ``None``.

        Promoting the current challenger to champion also clears the challenger alias.
        """
        version = self.version(version_id)
        if version_id is not None and (
            version is None or version["model_name"] != model_name
        ):
            raise RegistryError(
                f"model {model_name} has no version with the id {version_id}"
            )
        targets = {(model_name, alias): version_id}
        if alias == aliases.CHAMPION and version_id == self.holder(
            model_name, aliases.CHALLENGER
        ):
            targets[model_name, aliases.CHALLENGER] = None
        self.set_aliases(targets)

    def _history(self) -> list[Row]:
        return sorted(
            collect_bounded(self.alias_log.read(), MAX_ALIAS_CHANGES, "alias changes")
        )

    def _log_changes(self, changes: list[dict], history: list[Row]) -> None:
        next_id = history[-1]["change_id"] + 1 if history else 1
        if records := [
            {**change, "change_id": change_id}
            for change_id, change in enumerate(changes, next_id)
        ]:
            self.alias_log.append(
                create_local_df(self.spark, records, SCHEMAS["alias_log"]).coalesce(1)
            )

    def holder(self, model_name: str, alias: str = aliases.CHAMPION) -> int | None:
        """Return the version ID the alias points to, if any."""
        alias_df = aliases.resolve_alias(self.alias_log.read(), alias, "version_id")
        row = alias_df.filter(F.col("model_name") == model_name).first()
        return row["version_id"] if row else None

    def version(self, version_id: int | None) -> Row | None:
        """Return the registered version with the given ID, if any."""
        return (
            self.versions.read()
            .filter(F.col("version_id") == F.lit(version_id))
            .first()
        )

    def promote(
        self, scores_df: DataFrame, policy: Policy, model_name: str | None = None
    ) -> DataFrame:
        """Evaluate each model's latest version against its champion, then store, apply and return the decisions.

        The champion is updated and the challenger cleared in a single write after the decisions are stored,
        so rerunning after a failure at any point produces the same aliases.
        """
        candidates_df = promotion.candidates(
            self.versions.read(), self.alias_log.read()
        )
        if model_name is not None:
            candidates_df = candidates_df.filter(F.col("model_name") == model_name)
        candidates = collect_bounded(candidates_df, MAX_ALIAS_CHANGES, "models")
        self.set_aliases(
            {
                (candidate["model_name"], aliases.CHALLENGER): candidate["candidate_id"]
                for candidate in candidates
                if candidate["champion_id"] is not None
            }
        )

        candidates_df = create_local_df(
            self.spark,
            [candidate.asDict() for candidate in candidates],
            candidates_df.schema,
        )
        decisions_df = promotion.decide(scores_df, candidates_df, policy).withColumn(
            "decided_at", timestamp_ntz_literal(utc_now())
        )
        stored_df = self.decisions.append(decisions_df)
        targets = {}
        for decision in stored_df.select("model_name", "champion_after").collect():
            targets[decision["model_name"], aliases.CHAMPION] = decision[
                "champion_after"
            ]
            targets[decision["model_name"], aliases.CHALLENGER] = None
        self.set_aliases(targets)
        return stored_df

    def roll_back(self, model_name: str | None = None) -> DataFrame:
        """Roll back the champion alias to the previous champion for one model, or for all models by default."""
        rollbacks_df = aliases.get_rollback_targets(
            self.versions.read(), self.alias_log.read()
        )
        if model_name is not None:
            rollbacks_df = rollbacks_df.filter(F.col("model_name") == model_name)
        rollbacks = collect_bounded(rollbacks_df, MAX_ALIAS_CHANGES, "models")
        self.set_aliases(
            {
                (row["model_name"], aliases.CHAMPION): row["champion_after"]
                for row in rollbacks
            }
        )
        return create_local_df(
            self.spark, [row.asDict() for row in rollbacks], rollbacks_df.schema
        )
