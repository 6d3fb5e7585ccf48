"""An interpretable document quality classifier based on additive lookup tables.

Trains on a bounded sample of labelled documents and scores a corpus in one pass without a shuffle.
Scores depend only on the text.
"""

import json
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    Term,
    fit_additive_model,
)
from linegauge.llm.batches import apply_text_kernel
from linegauge.llm.documents import select_id_and_text, prepare_lookup_join_side
from linegauge.llm.text_features import FEATURES, text_features
from linegauge.sources.files import publish_text, read_text
from linegauge.sources.scratch import materialize


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        label: str = "quality",
        max_training_rows: int = 100_000,
        boosting: BoostingConfig = BoostingConfig(),
    ) -> Self:
        """Train on at most `max_training_rows` labelled documents, sampled by a hash of their ids.

        `labels` has `doc_id` and the column named by `label`. Labels other than 0 and 1 and labels of unknown
        documents are ignored; conflicting labels resolve to 0. Duplicate rows of a document form one example.
        With no examples every score is 0.5, and with a single class it is that class's smoothed frequency.
        """
        valid_labels = materialize(
            labels.filter(F.col(label).isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min(label).cast("double").alias("label"))
            .join(documents, "doc_id", "left_semi"),
            "quality-labels",
        )
        # Downsample first so that each task does not send `max_training_rows` rows to the final sort.
        sampling_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
        downsampled = valid_labels.filter(
            sampling_key < 2 * max_training_rows / max(valid_labels.count(), 1)
        )
        sample = prepare_lookup_join_side(
            downsampled.orderBy(sampling_key, "doc_id").limit(max_training_rows),
            "quality-sample",
        )
        examples = (
            select_id_and_text(documents)
            .join(sample, "doc_id")
            .withColumn(
                "features",
                apply_text_kernel(lambda: _extract_packed_features, "BINARY"),
            )
            .groupBy(F.xxhash64("doc_id").alias("order"), "label")
            .agg(F.max("features").alias("features"))
            .toArrow()
            .sort_by("order")
        )
        features = np.frombuffer(
            b"".join(examples["features"].to_pylist()), np.float32
        ).reshape(-1, len(FEATURES))
        return cls(fit_additive_model(features, examples["label"].to_numpy(), boosting))

    def score(self) -> Column:
        """Return the probability that `text` is high quality. Texts are never truncated; null is treated as empty."""
        kernel = partial(_score_texts, self.model)
        return apply_text_kernel(lambda: kernel, "DOUBLE")

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least `threshold`, preserving all columns, duplicates and rows with a null id."""
        return documents.filter(self.score() >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the lookup tables to a single JSON file, referencing features by name."""
        terms = [
            {
                "features": [FEATURES[feature] for feature in term.features],
                "edges": [edges.tolist() for edges in term.edges],
                "table": term.table.tolist(),
            }
            for term in self.model.terms
        ]
        publish_text(
            spark, path, json.dumps({"intercept": self.model.intercept, "terms": terms})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        payload = json.loads(read_text(spark, path))
        terms = [
            Term(
                tuple(map(FEATURES.index, term["features"])),
                tuple(map(np.array, term["edges"])),
                np.array(term["table"]),
            )
            for term in payload["terms"]
        ]
        return cls(AdditiveModel(payload["intercept"], terms))


def _extract_packed_features(texts: list[bytes]) -> pa.Array:
    return pa.array([row.tobytes() for row in text_features(texts)], pa.binary())


def _score_texts(model: AdditiveModel, texts: list[bytes]) -> pa.Array:
    return pa.array(model.probabilities(text_features(texts)))
