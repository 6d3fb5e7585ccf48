"""Serving jobs: publish the latest features and score new inspections with the champion model."""

from linegauge.domain.feeds import INSPECTION_FEED
from linegauge.jobs.model_store import ModelStore
from linegauge.jobs.refresh import Warehouse
from linegauge.models.store import load_model
from linegauge.streaming.scoring import LiveScoring


def publish_features(warehouse: Warehouse) -> int | None:
    """Upsert each machine's latest features into the serving table. Return None if nothing changed."""
    return warehouse.serving.publish(warehouse.features.read())


def score_new_inspections(warehouse: Warehouse, store: ModelStore) -> None:
    """Append the champion's score for every inspection ingested since the last call."""
    LiveScoring(
        warehouse.bronze(INSPECTION_FEED),
        warehouse.serving,
        load_model(store.champion),
        warehouse.folder,
    ).run()
