"""Train and release a model from a site's prepared flow files, using the columns its flow meters export."""

import logging

from flowwarden.functions.metrics import COUNTS
from flowwarden.operators import features, metrics, splitting
from flowwarden.sources.parts import PartTable
from flowwarden.sources.workspace import checkpoint_df
from flowwarden.training import retraining, tournament
from flowwarden.training.dataset import TrainingSet
from flowwarden.training.project import Project

SPLITS = ("train", "val", "test")

log = logging.getLogger(__name__)


def train_and_release(project: Project) -> dict:
    """Split the prepared dataset, run model selection, retrain and release, then report on the selected model.

    If the data lacks either attack or benign flows, skip training and return the ``status`` ``missing_class``.
    """
    features_df, feature_names = features.build_feature_matrix(
        PartTable(project.spark, project.prepared_dir).read()
    )
    dataset = TrainingSet(
        splitting.stratified(checkpoint_df(features_df)), feature_names
    )
    if not 0 < dataset.attacks(*SPLITS) < dataset.size(*SPLITS):
        log.error("%s needs both attacks and harmless flows", project.prepared_dir)
        return {"status": "missing_class"}

    tournament.hold(project, dataset)
    candidate = retraining.retrain(project, dataset)
    decision = retraining.release(project, dataset, candidate)
    test_scores_df = candidate.scores(project).filter("split_name = 'test'")
    confusion_matrix = metrics.confusion_matrix(
        test_scores_df, [], candidate.threshold
    ).first()
    auc_metrics = metrics.ranking_metrics(test_scores_df, []).first()
    return {
        "status": "success",
        "feature_count": len(feature_names),
        **{f"{split}_rows": dataset.size(split) for split in SPLITS},
        "algorithm_name": candidate.name,
        "threshold": candidate.threshold,
        **{name: confusion_matrix[name] for name in COUNTS},
        "roc_auc": auc_metrics["roc_auc"],
        "pr_auc": auc_metrics["pr_auc"],
        "promoted": decision["promoted"],
    }
