import time

import pytest
from pyspark.sql import functions as F

from voltlake.llm.shared import is_stored, numbered, saved, spread_join
from voltlake.llm.spans import matches_with_places


def test_row_numbers_outlast_other_file_splits(spark, docs):
    """Executors that come or go change how files are cut into partitions."""
    table = saved(docs.unionByName(docs).withColumn("row_no", F.lit(1)), "stable-rows")
    assert is_stored(table) and not is_stored(table.filter("doc_id > 1"))

    def numbers():
        rows, row = numbered(table, "stable-rows")
        assert row != "row_no" and rows.columns == [*table.columns, row]
        return rows.select(F.xxhash64(*docs.columns), row).collect()

    before = numbers()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        after = numbers()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(before) == sorted(after)
    assert len({row for _, row in before}) == 2 * docs.count()


def test_tables_made_on_the_way_are_numbered_too(no_docs, docs):
    for df in (docs, no_docs, docs.filter("doc_id < 9")):
        rows, row = numbered(df, "made-rows")
        assert rows.select(row).distinct().count() == rows.count() == df.count()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_a_plain_join(spark, how):
    many = spark.range(500).select((F.col("id") % 7).alias("key"), "id", F.lit(0).alias("part"))
    few = spark.range(5).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    spread, plain = spread_join(many, few, ["key"], ["id"], how), many.join(few, "key", how)
    assert sorted(map(str, spread.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_many_matches_take_linear_time(spark):
    text = spark.createDataFrame([("1.2.3.4 " * 400_000,)], "text string")
    start = time.monotonic()
    found = text.select(matches_with_places(F.col("text"), r"[0-9.]+").alias("m")).select(F.size("m"), F.element_at("m", -1)["start"]).first()
    assert tuple(found) == (400_000, 8 * 399_999)
    assert time.monotonic() - start < 60
