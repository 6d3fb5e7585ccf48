"""Score inspections as they arrive."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from linegauge.domain.feeds import INSPECTION_FEED
from linegauge.domain.serving import ServingTable
from linegauge.models.logistic import LogisticModel
from linegauge.sources.scratch import materialize
from linegauge.streaming.runtime import AppendTable, run_available_now
from linegauge.streaming.validation import StreamValidator

_INFERENCE_SCHEMA = """unit_id STRING, machine_id STRING, timestamp TIMESTAMP, feature_timestamp TIMESTAMP,
    model_version BIGINT, prob_defective DOUBLE, prediction BIGINT"""


def get_inference_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(
        spark, f"{folder}/inference", StructType.fromDDL(_INFERENCE_SCHEMA)
    )


@dataclass(frozen=True)
class LiveScoring:
    """Scores a raw inspections table into an inference table under `folder`, and quarantines invalid rows."""

    inspections: AppendTable
    serving: ServingTable
    model: LogisticModel
    folder: str

    @property
    def inference(self) -> AppendTable:
        return get_inference_table(self.inspections.spark, self.folder)

    def run(self) -> None:
        """Score new inspections with the currently published features, regardless of staleness.

        The features are materialized before the join so that Spark has size statistics. It broadcasts
        them if they are small enough, and otherwise splits the skewed partitions of high-volume machines.
        """
        features = materialize(
            self.serving.read().withColumnRenamed("timestamp", "feature_timestamp"),
            "published",
        )
        enriched_df = INSPECTION_FEED.clean(self.inspections.stream()).join(
            features, "machine_id", "left"
        )
        quarantine_writer = StreamValidator(
            INSPECTION_FEED, self.inspections, self.folder
        ).quarantine_sink()
        run_available_now(
            self.inference.sink(self.model.score(enriched_df)), quarantine_writer
        )
