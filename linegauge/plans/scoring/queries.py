"""Scoring and model documentation for the stored champion model."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from linegauge.domain.feeds import INSPECTION_FEED, LABEL
from linegauge.domain.periods import (
    PREVIOUS_REFRESH_DATES,
    INITIAL_SPLIT_WINDOWS,
    LAST_REFRESH_DATE,
)
from linegauge.domain.serving import ServingTable
from linegauge.domain.training_set import ROW_KEYS
from linegauge.jobs.evaluation import evaluate
from linegauge.jobs.inference_log import InferenceLog
from linegauge.models.logistic import LogisticModel, rank_terms
from linegauge.sources.scratch import new_scratch_path
from linegauge.sources.tables import read_history
from linegauge.streaming.replay import replay_deliveries, get_raw_table
from linegauge.streaming.scoring import LiveScoring
