"""Tests for row helpers that do not depend on row order or IDs."""

from pyspark.sql import functions as F

from kinolake.llm.rows import explode_copies


def test_explode_copies_emits_all_rows_and_spreads_them_across_partitions(spark):
    expected = {None: 1, 1: 4095, 2: 4096, 3: 4097, 4: 1_000_000}
    df = explode_copies(
        spark.createDataFrame(list(expected.items()), "doc_id long, copies long")
    )
    assert df.columns == ["doc_id"]
    assert dict(df.groupBy("doc_id").count().collect()) == expected
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 250_000
