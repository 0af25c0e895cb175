"""Train the sensor reading classifiers once and persist them for batch and streaming scoring."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from millwright.models import diagnosis, evaluation
from millwright.models.logistic import Classifier
from millwright.sources.filesystem import (
    list_committed_numbers,
    mark_committed,
    read_marker,
    write_marker,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainedModels:
    """The trigger and failure-type classifiers with their holdout evaluation metrics."""

    trigger: Classifier
    failure_type: Classifier
    trigger_area_under_roc: float
    failure_type_mean_recall: float

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted_type`` to readings or Silver, batch or streaming, without a shuffle."""
        scored = diagnosis.with_trigger_score(
            readings.drop("score", "predicted_type"), self.trigger
        )
        return diagnosis.with_predicted_type(scored, self.failure_type)


def train(train_df: DataFrame, holdout_df: DataFrame) -> TrainedModels:
    """Fit both classifiers on the training set and evaluate them on the holdout set.

    Raises ValueError if either fails to beat the random baseline, for example when an input is empty.
    """
    trigger = diagnosis.fit_trigger_model(train_df)
    failure_type = diagnosis.fit_failure_type_model(train_df)
    scored = diagnosis.with_trigger_score(
        holdout_df.filter(diagnosis.HAS_TRIGGER_LABEL), trigger
    )
    predictions = diagnosis.with_predicted_type(
        holdout_df.filter(diagnosis.HAS_FAILURE_LABEL), failure_type
    )
    auc = evaluation.area_under_roc(
        scored.selectExpr("predictive_maintenance_trigger AS label", "score")
    )
    recall = evaluation.macro_recall(predictions)
    if (auc or 0) <= 1 / 2 or (recall or 0) <= 1 / len(diagnosis.FAILURE_TYPES):
        raise ValueError(
            f"The models do no better than guessing: area under the ROC curve {auc}, recall {recall}"
        )
    return TrainedModels(trigger, failure_type, auc, recall)


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned storage for ``TrainedModels``, with one small JSON file per version.

    The files contain SQL expressions that are executed during scoring, so secure the folder like source code.
    """

    spark: SparkSession
    root: str

    def save(self, models: TrainedModels) -> int:
        """Save the models as a new version and return the version number."""
        version = max(list_committed_numbers(self.spark, self.root), default=0) + 1
        write_marker(
            self.spark, self._path(version), json.dumps(asdict(models), indent=2)
        )
        mark_committed(self.spark, self.root, version)
        log.info("Stored version %d of the models under %s", version, self.root)
        return version

    def load(self, version: int | None = None) -> TrainedModels:
        """Load the given version, or the latest if none is specified."""
        matching = [
            number
            for number in list_committed_numbers(self.spark, self.root)
            if version in (None, number)
        ]
        if not matching:
            raise FileNotFoundError(
                f"No such version of the models is stored under {self.root}"
            )
        payload = json.loads(read_marker(self.spark, self._path(matching[-1])))
        classifiers = {
            name: Classifier(tuple(payload[name]["log_odds"]))
            for name in ("trigger", "failure_type")
        }
        return TrainedModels(**payload | classifiers)

    def _path(self, version: int) -> str:
        return f"{self.root}/{version}/models.json"
