"""Test generic operators against brute-force results and check their plans on skewed data."""

import re
import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from kinolake.operators import joins, ranking
from kinolake.operators.changes import (
    fingerprint,
    latest_per_key,
    filter_newer_than_stored,
    compare_row_counts,
)
from kinolake.operators.checks import EmptyTableError, require_rows
from tests.support import final_plan, rows_of


@pytest.fixture(scope="module")
def small_cluster(spark):
    """Return a session with low thresholds so that Spark plans small inputs like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16KB")
    return session


@pytest.fixture(scope="module")
def skewed(small_cluster):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = small_cluster.range(60_000, numPartitions=8)
    return df.select(key.alias("key"), F.xxhash64("id").alias("value"))


@pytest.fixture(scope="module")
def measurements():
    rng = Random(3)
    groups = ["hot"] * 5 + ["a", "b", None]
    rows = [
        (rng.choice(groups), rng.choice([0, rng.randrange(90)])) for _ in range(501)
    ]
    return [*rows, ("single", 4), ("pair", 1), ("pair", 2)]


def test_skew_join_splits_hot_key_unlike_plain_join(skewed):
    def aggregate_by_key(df):
        return df.groupBy("key").agg(F.max("value"), F.max("count"))

    counts_df = skewed.groupBy("key").count()
    plain_join_df = aggregate_by_key(skewed.join(counts_df, "key"))
    skew_join_df = aggregate_by_key(joins.skew_join(skewed, counts_df, "key"))
    assert "skew=true" not in final_plan(plain_join_df)
    assert "skew=true" in final_plan(skew_join_df)
    assert rows_of(skew_join_df) == rows_of(plain_join_df)


@pytest.mark.parametrize("files", [1, 8])
@pytest.mark.parametrize("value", ["value", "7"])
def test_left_join_one_to_many_salts_right_side_hot_key(
    small_cluster, skewed, value, files
):
    keys = small_cluster.range(1101).select(
        F.nullif(F.col("id") % 1100, F.lit(5)).alias("key")
    )
    right = skewed.withColumn("value", F.expr(value)).coalesce(files)
    joined = joins.left_join_one_to_many(
        keys, right, "key", joins.find_hot_keys(right, "key", 1000)
    )
    assert rows_of(joined) == rows_of(keys.join(right, "key", "left"))

    key_partition_counts = rows_of(joined.select("key", F.spark_partition_id()))
    assert max(key_partition_counts.values()) <= 2 * 20_000 / 2


def test_find_hot_keys_returns_all_hot_keys(spark):
    df = spark.range(30_000).select((F.col("id") % 3000).alias("key"))
    assert (
        joins.find_hot_keys(df, "key", rows_per_shard=4)["shards"].to_pylist()
        == [3] * 3000
    )


def test_salted_join_allows_predicate_pushdown(spark, skewed, tmp_path):
    skewed.write.parquet(str(tmp_path / "right"))
    right = spark.read.parquet(str(tmp_path / "right"))
    hot_keys = joins.find_hot_keys(right, "key", 1000)
    joined = joins.left_join_one_to_many(
        spark.range(5).toDF("key"), right, "key", hot_keys
    )
    scans = re.findall(
        r"PushedFilters: \[(.*?)\]", final_plan(joined.where("value > 0"))
    )
    assert len(scans) == 2 and all("GreaterThan(value,0)" in scan for scan in scans)


def test_joins_preserve_duplicates_and_never_match_null_keys(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, None)], "n int, key string"
    )
    right = spark.createDataFrame([("a", 8), ("a", 9), (None, 7)], "key string, m int")
    assert rows_of(joins.semi_join(left, right, "key")) == {(1, "a"): 2}
    assert rows_of(joins.anti_join(left, right, "key")) == {(2, "b"): 1, (3, None): 1}
    assert rows_of(
        joins.left_join_one_to_many(left, right, "key"), "n", "m"
    ) == Counter([(1, 8), (1, 8), (1, 9), (1, 9), (2, None), (3, None)])


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    plan = final_plan(ranking.top_k_per_group(skewed, ["key"], ["value"], 3))
    assert "row_number(), 3, Partial" in plan.split("Exchange")[1]


def test_top_k_avoids_global_sort(skewed):
    top_df = ranking.top_k(skewed, [F.desc("value")], 3)
    assert "TakeOrderedAndProject" in final_plan(top_df)
    assert [row.place for row in top_df.collect()] == [1, 2, 3]


def test_number_rows_is_consecutive_across_range_partitions(small_cluster):
    values = Random(2).sample(range(10_000), 700)
    df = small_cluster.createDataFrame(
        [(value,) for value in [*values, None]], "value int"
    )
    ranked_df = ranking.number_rows(df, [F.desc_nulls_last("value")])
    assert rows_of(ranked_df) == Counter(
        enumerate([*sorted(values, reverse=True), None], start=1)
    )


def test_cumulative_counts_include_ties_and_null_groups(small_cluster, measurements):
    df = small_cluster.createDataFrame(measurements, "name string, value int")
    expected = Counter(
        (
            name,
            value,
            sum(
                group == name and other_value <= value
                for group, other_value in measurements
            ),
            sum(group == name for group, _ in measurements),
        )
        for name, value in measurements
    )
    assert rows_of(ranking.with_cumulative_counts(df, ["name"], "value")) == expected


def test_median_is_exact(small_cluster, measurements):
    df = small_cluster.createDataFrame(measurements, "name string, value int")
    distribution_df = ranking.value_distribution(df, ["name"], "value")
    medians_df = distribution_df.groupBy("name").agg(
        ranking.median_of_distribution("value")
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(value for group, value in measurements if group == name)
        for name, _ in measurements
    }


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = spark.createDataFrame(
        [("a", 1, 9, 5), ("a", 2, 1, 6), ("a", 2, 2, None), ("b", 1, 1, 7)],
        "key string, time int, serial int, value int",
    )
    latest_df = latest_per_key(
        df, ["key"], ["time", "serial"], F.max("value").alias("highest")
    )
    assert set(rows_of(latest_df, "key", "value", "highest")) == {
        ("a", None, 6),
        ("b", 7, 7),
    }


def test_filter_newer_than_stored_drops_stale_and_replayed_rows(spark):
    schema = "key string, time int"
    stored_df = spark.createDataFrame(
        [("same", 2), ("old", 3), ("new", 1), ("load", None)], schema
    )
    keys = ["same", "old", "new", "load", "unknown"]
    incoming_df = spark.createDataFrame([(key, 2) for key in keys], schema)
    newer_df = filter_newer_than_stored(incoming_df, stored_df, ["key"], ["time"])
    assert {row.key for row in newer_df.collect()} == {"new", "load", "unknown"}


def test_compare_row_counts_uses_multiset_semantics(spark):
    before = spark.createDataFrame([(1,), (1,), (None,)], "value int")
    after = spark.createDataFrame([(1,), (None,), (2,)], "value int")
    assert set(rows_of(compare_row_counts(before, after))) == {
        (1, 2, 1),
        (None, 1, 1),
        (2, 0, 1),
    }


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    values = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    df = spark.createDataFrame(values * 2, "left string, right string")
    assert df.select(fingerprint(df.columns)).distinct().count() == len(values)


def test_require_rows_error_includes_table_name(spark):
    require_rows(spark.range(1), "titles")
    with pytest.raises(EmptyTableError, match="titles"):
        require_rows(spark.range(0), "titles")
