from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from linegauge.sources.scratch import new_scratch_path
from linegauge.sources.small import collect_bounded, create_small_df
from linegauge.sources.upserted import UpsertedTable
from linegauge.sources.versioned import VersionedTable


def test_versions_start_at_zero_and_have_independent_schemas(spark, folder):
    table = VersionedTable(spark, f"{folder}/with space")
    assert table.write(spark.range(2), describe=lambda df: {"rows": df.count()}) == 0
    assert table.write(create_small_df(spark, [], "name STRING")) == 1
    assert table.read().columns == ["name"]
    assert sorted(table.read(0).collect()) == [(0,), (1,)]
    assert sorted(table.history("rows BIGINT").select("version", "rows").collect()) == [
        (0, 2),
        (1, None),
    ]
    with pytest.raises(LookupError, match="no version 2"):
        table.read(2)


def test_failed_and_rejected_writes_are_not_committed(spark, folder):
    table = VersionedTable(spark, folder)
    with pytest.raises(PySparkException):
        table.write(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id")
        )
    with pytest.raises(ValueError):
        table.write(spark.range(5), describe=Mock(side_effect=ValueError))
    with pytest.raises(LookupError):
        table.read()
    assert table.write(spark.range(3)) == 0
    assert table.read_appended().count() == 3


def test_write_with_explicit_version_is_idempotent(spark, folder):
    table = VersionedTable(spark, folder)
    for version, row_count in [(0, 2), (0, 50), (1, 3)]:
        table.write(spark.range(row_count), version)
    assert table.read_appended().count() == 5


def test_upsert_results_are_consistent_across_compaction(spark, folder):
    table = UpsertedTable(VersionedTable(spark, folder), ["k"], "run", most_layers=2)
    expected = {}
    for version, updates in enumerate(
        [{"a": 1, "b": 1}, {"b": None}, {"c": 3}, {"c": 4}], start=1
    ):
        assert (
            table.upsert(create_small_df(spark, updates.items(), "k STRING, x INT"))
            == version
        )
        expected |= {key: (key, x, version) for key, x in updates.items()}
        assert sorted(table.read().collect()) == list(expected.values())
    assert [
        table.layers.read(version).count() for version in table.layers.versions()
    ] == [2, 1, 3, 1]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "x")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "ids", most=3)) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_bounded(spark.range(4), "ids", most=3)
