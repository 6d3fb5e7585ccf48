from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from linegauge.domain.feeds import INSPECTION_FEED, LABEL_FEED
from linegauge.streaming.label_join import LabelJoin
from linegauge.streaming.replay import get_raw_table
from tests.support.records import day, inspection, raw_rows, verdict


def test_pause_scans_state_store_once(spark, folder, capsys):
    join = LabelJoin(
        get_raw_table(spark, folder, INSPECTION_FEED),
        get_raw_table(spark, folder, LABEL_FEED),
        folder,
    )
    join.inspections.append(
        raw_rows(
            spark,
            INSPECTION_FEED,
            [inspection("old", day(0)), inspection("new", day(100))],
        )
    )
    join.verdicts.append(raw_rows(spark, LABEL_FEED, [verdict("new", day(101))]))
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        join.pause()
    scans = set()
    for call in write_spy.call_args_list:
        call.args[0]._df.explain()
        scans |= {
            line.partition("BatchScan")[2]
            for line in capsys.readouterr().out.splitlines()
        } - {""}
    assert len(scans) == 1
    assert [row.unit_id for row in join.expired.read().collect()] == ["old"]
