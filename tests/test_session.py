import pytest
from pyspark.sql import functions as F

from lexiflow import session


def test_reused_results_need_a_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "_configured_root", lambda s: None)
    with pytest.raises(RuntimeError):
        session.materialize(spark.range(10))
    session.ship_package(spark)  # nothing to ship to, and no error


def test_materialize_keeps_rows_and_columns(spark):
    out = session.materialize(spark.range(5))
    assert sorted(r.id for r in out.collect()) == list(range(5))
    empty = session.materialize(spark.range(5).where("id > 9"))
    assert empty.columns == ["id"] and empty.count() == 0


def test_fresh_folders_are_new_and_owned(spark):
    a = session.fresh_folder(spark, "x")
    b = session.fresh_folder(spark, "x")
    assert a != b and a.startswith(session.checkpoint_root(spark))
    assert session.claim_output(spark, a) == "overwrite"


def test_rows_of_one_row_group_are_spread_over_tasks(spark, scratch_dir):
    path = f"{scratch_dir}/one"
    spark.range(20000).coalesce(1).write.parquet(path)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2k")  # cuts the file into many splits, all but one without rows
    try:
        table = spark.read.parquet(path)
        assert table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        sizes = session.spread(table, "id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert len(sizes) >= spark.sparkContext.defaultParallelism and sum(r["count"] for r in sizes) == 20000
