from pathlib import Path

from linegauge.sources.versioned import VersionedTable
from tests.support.compare import assert_same_rows


def test_versioned_table_is_smaller_than_default_parquet(spark, folder):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "concat('unit-', id) AS unit_id", "id * 977 AS second"
    )
    table = VersionedTable(spark, f"{folder}/table")
    table.write(df)
    df.write.parquet(f"{folder}/plain")

    def get_size_bytes(subdir: str) -> int:
        return sum(
            path.stat().st_size for path in Path(folder, subdir).rglob("*.parquet")
        )

    assert get_size_bytes("table") < 0.8 * get_size_bytes("plain")
    assert_same_rows(table.read(), df)
