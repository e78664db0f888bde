from sinkready.sources.files import read_parquet
from tests.helpers import physical_plan


def test_read_parquet_does_not_shuffle_small_table(spark, folder):
    spark.range(60_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS text"
    ).write.parquet(folder)
    assert "Exchange" not in physical_plan(read_parquet(spark, folder))
