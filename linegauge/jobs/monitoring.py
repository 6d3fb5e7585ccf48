"""Monitor the champion model in production and retrain when it drifts from its baseline."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.domain.drift import (
    AlertLimits,
    combine_baseline_and_live,
    compute_drift_signals,
)
from linegauge.domain.events import join_labels
from linegauge.domain.features import FEATURE_KEY, LOOKBACK, compute_rolling_features
from linegauge.domain.feeds import INSPECTION_FEED, LABEL_FEED
from linegauge.functions.times import to_micros
from linegauge.jobs.model_store import ModelStore
from linegauge.jobs.refresh import Warehouse
from linegauge.jobs.retraining import EmptySplit, run_cycle
from linegauge.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def monitor(
    warehouse: Warehouse, store: ModelStore, thresholds: AlertLimits
) -> DataFrame:
    """Check inspections and scores after the champion's baseline period for drift, and retrain on new alerts."""
    baseline = store.baseline.read()
    baseline_start, baseline_end = baseline.select(
        *(F.unix_micros(agg_fn("timestamp")) for agg_fn in (F.min, F.max))
    ).first()
    inspections = INSPECTION_FEED.clean(warehouse.bronze(INSPECTION_FEED).read())
    live = inspections.filter(_is_after(baseline_end))
    # The feature table lags until lab labels arrive, so compute live features directly from the inspections.
    features = compute_rolling_features(
        inspections.filter(_is_after(baseline_end - to_micros(LOOKBACK)))
    ).filter(_is_after(baseline_end))

    scored_by_champion = F.col("model_version") == store.champion_version()
    labels = LABEL_FEED.clean(warehouse.bronze(LABEL_FEED).read())
    scores = join_labels(
        warehouse.inference.read().filter(_is_after(baseline_end) & scored_by_champion),
        labels,
    )
    signals = compute_drift_signals(
        readings=combine_baseline_and_live(baseline, live),
        features=combine_baseline_and_live(
            baseline.dropDuplicates(list(FEATURE_KEY)), features
        ),
        # The baseline has only the model's columns, so take the supplier distribution from that period's inspections.
        categories=combine_baseline_and_live(
            inspections.filter(
                _is_after(baseline_start - 1) & ~_is_after(baseline_end)
            ),
            live,
        ),
        scores=combine_baseline_and_live(baseline, scores),
        limits=thresholds,
    )
    return retrain_on_alert(
        signals, store.checks, lambda: run_cycle(warehouse.model_tables, store)
    )


def _is_after(epoch_micros: int) -> Column:
    return F.col("timestamp") > F.timestamp_micros(F.lit(epoch_micros))


def retrain_on_alert(
    signals: DataFrame, checks: VersionedTable, retrain: Callable[[], DataFrame]
) -> DataFrame:
    """Write the signals to `checks`, then call `retrain` if any alert was not handled by an earlier retraining.

    After retraining, the signals are written again with the outcome: `retrained`, the challenger and champion
    test AUC-PR, and `promoted`. If retraining fails or needs more labels, the alerts stay open for
    the next check. Returns the last version written.
    """
    recorded = checks.read(checks.write(_with_retrain_outcome(signals, {})))
    handled_alerts = checks.read_appended().filter("alert AND retrained")
    new_alert_count = (
        recorded.filter("alert")
        .join(handled_alerts, ["month_start", "signal", "subject"], "left_anti")
        .count()
    )
    if not new_alert_count:
        return recorded
    log.warning("retraining after %d new drift alerts", new_alert_count)
    try:
        outcome = retrain().first().asDict()
    except EmptySplit as exc:
        log.warning("retraining has to wait: %s", exc)
        return recorded
    return checks.read(checks.write(_with_retrain_outcome(recorded, outcome)))


def _with_retrain_outcome(signals: DataFrame, outcome: dict) -> DataFrame:
    auc_columns = {
        name: F.lit(outcome.get(name)).cast("double")
        for name in ("challenger_auc_pr", "champion_auc_pr")
    }
    promoted = F.lit(outcome.get("promoted", False))
    return signals.withColumns(
        {"retrained": F.lit(bool(outcome)), **auc_columns, "promoted": promoted}
    )
