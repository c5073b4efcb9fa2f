"""A file-based model registry that tracks the champion and challenger versions.

Models are stored in ``versions/`` and are immutable. Each file in ``roles/`` maps roles to
versions, and the latest complete file is the active one. The registry is append-only, so a job that
fails midway leaves the serving models unchanged, and every previous champion stays available.
"""

import json
import logging
import uuid
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.direction import CHALLENGER, CHAMPION
from tickwright.models.direction_model import DirectionModel
from tickwright.models.scoring import CHAMPION_RATIO, ServingModels
from tickwright.models.training import Evaluation
from tickwright.sources import storage
from tickwright.sources.tables import create_small_dataframe

BACKUP = "backup"
# A deployment time early enough to include every data point.
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)

_SINCE = "since"
_RUN_SCHEMA = (
    "version string, role string, trigger string, trained_at timestamp, model_type string, "
    "parameters map<string, string>, features array<string>, is_calibrated boolean, "
    "evaluation struct<profile: string, n_train_samples: bigint, n_test_samples: bigint, "
    "majority_share: double, accuracy: double, precision_weighted: double, "
    "recall_weighted: double, f1_weighted: double, log_loss: double, raw_log_loss: double>"
)

log = logging.getLogger(__name__)


class MissingModelError(LookupError):
    """Raised when no model is registered for a required role."""


@dataclass(frozen=True)
class ModelRegistry:
    """A registry of the model versions stored under ``path``."""

    spark: SparkSession
    path: str

    def register(
        self,
        model: DirectionModel,
        role: str,
        evaluation: Evaluation | None = None,
        trigger: str = "manual",
        since: datetime | None = None,
    ) -> str:
        """Save a model and its run metadata, assign it to ``role`` and return its version.

        The deployment time defaults to now; a replay passes its event time as ``since`` instead.
        """
        now = datetime.now(UTC)
        version = f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        model.save(self.spark, self.version_path(version))
        run = {
            "version": version,
            "role": role,
            "trigger": trigger,
            "trained_at": now.isoformat(),
            "model_type": model.model_type,
            "parameters": model.parameters,
            "is_calibrated": model.is_calibrated,
            "features": model.features,
            "evaluation": asdict(evaluation) if evaluation else None,
        }
        storage.write_text(
            self.spark, f"{self.path}/runs/{version}.json", json.dumps(run)
        )
        self._assign(self.roles() | {role: version}, since)
        return version

    def roles(self) -> dict[str, str]:
        """Return the model version for each assigned role."""
        return {
            role: version
            for role, version in self._in_force().items()
            if role != _SINCE
        }

    def in_service_since(self) -> datetime | None:
        """Return when the roles last changed. Earlier predictions were made by other models."""
        since = self._in_force().get(_SINCE)
        return datetime.fromisoformat(since) if since else None

    def load(self, role: str) -> DirectionModel | None:
        """Load the model assigned to ``role``, or return None if the role is unassigned."""
        version = self.roles().get(role)
        return (
            DirectionModel.load(self.spark, self.version_path(version))
            if version
            else None
        )

    def holdout_accuracy(self, role: str) -> float | None:
        """Return the holdout accuracy of the model in ``role``, or None if it was not recorded."""
        run_json = storage.read_text(
            self.spark, f"{self.path}/runs/{self.roles().get(role)}.json"
        )
        evaluation = json.loads(run_json)["evaluation"] if run_json else None
        return evaluation and evaluation["accuracy"]

    def contenders(self, champion_ratio: float = CHAMPION_RATIO) -> ServingModels:
        """Load the serving models, using only the champion if the challenger fails to load."""
        try:
            challenger = self.load(CHALLENGER)
        except (
            OSError,
            KeyError,
            ValueError,
            Py4JJavaError,
            PySparkException,
        ) as error:
            log.warning(
                "Serving the champion alone; the challenger cannot be loaded: %s", error
            )
            challenger = None
        return ServingModels(self.load(CHAMPION), challenger, champion_ratio)

    def promote_challenger(self) -> None:
        """Atomically promote the challenger to champion and demote the champion to backup."""
        roles = self.roles()
        if CHALLENGER not in roles:
            raise MissingModelError(f"No challenger is saved in {self.path}")
        backup = {BACKUP: roles[CHAMPION]} if CHAMPION in roles else {}
        self._assign({CHAMPION: roles[CHALLENGER], **backup})

    def runs(self) -> DataFrame:
        """Return one row per saved model, with its parameters and holdout metrics."""
        runs_dir = f"{self.path}/runs"
        if not storage.exists(self.spark, runs_dir):
            return create_small_dataframe(self.spark, _RUN_SCHEMA)
        return self.spark.read.schema(_RUN_SCHEMA).json(runs_dir)

    def version_path(self, version: str) -> str:
        """Return a model version's directory, which ``PipelineModel.load`` can also read."""
        return f"{self.path}/versions/{version}"

    def _assignments(self) -> list[str]:
        return storage.list_folder(self.spark, f"{self.path}/roles")

    def _in_force(self) -> dict[str, str]:
        for name in reversed(self._assignments()):
            try:
                return json.loads(
                    storage.read_text(self.spark, f"{self.path}/roles/{name}")
                )
            except json.JSONDecodeError:
                log.warning("Ignoring the unfinished role assignment %s", name)
        return {}

    def _assign(self, roles: dict[str, str], since: datetime | None = None) -> None:
        last_id = max(
            (int(name.removesuffix(".json")) for name in self._assignments()), default=0
        )
        record = json.dumps(roles | {_SINCE: (since or datetime.now(UTC)).isoformat()})
        storage.write_text(
            self.spark, f"{self.path}/roles/{last_id + 1:08}.json", record
        )
