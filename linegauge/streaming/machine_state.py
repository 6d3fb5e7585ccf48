"""Compute each machine's current features directly from the inspection stream, without lab verdicts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.domain.features import FEATURE_INPUTS, LOOKBACK, compute_latest_features
from linegauge.domain.feeds import INSPECTION_FEED
from linegauge.domain.serving import ServingTable
from linegauge.functions.times import to_millis
from linegauge.operators.skew import salted_join
from linegauge.sources.versioned import VersionedTable
from linegauge.streaming.runtime import (
    AppendTable,
    batch_sink,
    run_available_now,
    default_batch_bytes,
)


@dataclass(frozen=True)
class MachineState:
    """Incrementally updates a serving table under `folder` from a raw inspections table.

    State holds one day of inspections per machine, ending at its latest inspection. A late row never
    needs older data, so there is no lateness limit. State is stored in a table because a keyed state
    store would send a high-volume machine's entire day to a single task.
    """

    inspections: AppendTable
    folder: str

    @property
    def serving(self) -> ServingTable:
        return ServingTable(self.inspections.spark, f"{self.folder}/serving")

    @property
    def recent(self) -> VersionedTable:
        return VersionedTable(
            self.inspections.spark, f"{self.folder}/recent_inspections"
        )

    def run(self) -> None:
        raw_df = self.inspections.stream(default_batch_bytes(self.inspections.spark))
        valid_df = INSPECTION_FEED.clean(raw_df).select(*FEATURE_INPUTS)
        run_available_now(batch_sink(valid_df, self.folder, self._absorb))

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        df = (
            self.recent.read(batch_id - 1).unionByName(batch_df)
            if batch_id
            else batch_df
        )
        latest_times = df.groupBy("machine_id").agg(
            F.max(F.unix_millis("timestamp")).alias("_newest")
        )
        in_lookback = f"unix_millis(timestamp) >= _newest - {to_millis(LOOKBACK)}"
        self.recent.write(
            salted_join(df, latest_times, "machine_id")
            .filter(in_lookback)
            .drop("_newest"),
            version=batch_id,
        )
        self.serving.publish(compute_latest_features(self.recent.read(batch_id)))
