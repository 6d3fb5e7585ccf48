"""End-to-end CLI tests on synthetic plant data, covering warehouse refresh and query output."""

import json
from datetime import datetime, timedelta

import pytest

from linegauge.cli import main
from linegauge.domain.feeds import FEEDS
from linegauge.jobs.refresh import Warehouse
from tests.support.records import inspection, verdict


def test_final_refresh_from_json_is_idempotent(spark, tmp_path, folder):
    now = datetime.now()
    inspections = [
        inspection("judged", now),
        inspection("waiting", now),
        inspection("bad", now, shift="weekend"),
    ]
    for feed, records in zip(
        FEEDS, [inspections, [verdict("judged", now + timedelta(hours=1), 1)]]
    ):
        landing_file = tmp_path / "landing" / feed.name / "today.json"
        landing_file.parent.mkdir(parents=True)
        landing_file.write_text(
            "\n".join(json.dumps(record, default=str) for record in records)
        )

    warehouse = Warehouse(spark, f"{folder}/warehouse")
    for _ in range(2):
        main(
            [
                "refresh",
                f"--landing={folder}/landing",
                f"--warehouse={warehouse.folder}",
                "--final",
            ]
        )
        labels_df = warehouse.spine.read().select("unit_id", "is_defective")
        assert sorted(labels_df.collect()) == [("judged", 1), ("waiting", None)]
        assert [
            row.unit_id
            for row in warehouse.validation(FEEDS[0]).quarantine.read().collect()
        ] == ["bad"]


def test_predefined_query_writes_parquet_output(spark, data_dir, folder):
    main(
        ["query", "range_violations", f"--data={data_dir}", f"--output={folder}/result"]
    )
    assert spark.read.parquet(f"{folder}/result").count() == 12
