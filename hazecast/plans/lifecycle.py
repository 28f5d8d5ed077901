"""Jobs that ingest and then train, for scheduled runs and cold starts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazecast.errors import IngestFailed
from hazecast.operators.metrics import QualityGate
from hazecast.plans.deployment import Deployment
from hazecast.plans.ingest import IngestResult, backfill, ingest
from hazecast.plans.training import CANDIDATES, Fitter, TrainingResult, train


def ingest_and_train(
    fetches_df: DataFrame,
    registry_df: DataFrame,
    deployment: Deployment,
    cities: Sequence[str] | None = None,
    gate: QualityGate = QualityGate(),
    candidates: Mapping[str, Fitter] = CANDIDATES,
) -> tuple[IngestResult, TrainingResult]:
    """Ingest the fetches, then train on the full, updated feature store.

    Raises ``IngestFailed`` before training if no city succeeded.
    """
    ingest_result = ingest(fetches_df, registry_df, deployment, cities)
    if not ingest_result.summary["successful"]:
        raise IngestFailed(
            f"No city could be ingested; see {deployment.failures.folder.path}."
        )
    return ingest_result, train(deployment.store.read(), deployment, gate, candidates)


@dataclass(frozen=True)
class ModelReadiness:
    """The steps run by ``ensure_model`` and the resulting deployment state."""

    ingested: bool
    trained: bool
    store_rows: int
    runs_logged: int
    model_name: str


def ensure_model(
    fetches_df: DataFrame,
    registry_df: DataFrame,
    deployment: Deployment,
    force: bool = False,
    candidates: Mapping[str, Fitter] = CANDIDATES,
) -> ModelReadiness:
    """Train only if ``force`` is set, or if the model or its explainer data fails to load.

    An empty store is backfilled before training. Nothing is written if training is skipped.
    """
    needs_training = force or not deployment.models.is_usable()
    needs_backfill = needs_training and deployment.store.read().isEmpty()
    if needs_backfill:
        backfill(fetches_df, registry_df, deployment)
    store_df = deployment.store.read()
    if needs_training:
        train(store_df, deployment, candidates=candidates)
    run_count = deployment.history.read().count()
    return ModelReadiness(
        needs_backfill,
        needs_training,
        store_df.count(),
        run_count,
        deployment.models.load().name,
    )
