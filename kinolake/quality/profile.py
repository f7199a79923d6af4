"""Column statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from kinolake.operators.joins import union_all
from kinolake.sources.schemas import BOOLEAN, DOUBLE, INT, STRING, schema
from kinolake.sources.tables import literal_table

_COLUMN_METADATA_SCHEMA = schema(
    column_no=INT, table_name=STRING, column_name=STRING, is_text=BOOLEAN
)


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum string length for every column.

    Each table is scanned once. Duplicate values are aggregated before the only large shuffle.
    """
    column_metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        values = df.select(F.posexplode(F.array(*map(_as_text, df.schema))))
        unpivoted_dfs.append(
            values.select(
                (F.col("pos") + len(column_metadata)).alias("column_no"), "col"
            )
        )
        for field in df.schema:
            column_metadata.append(
                (len(column_metadata), name, field.name, field.dataType == STRING)
            )

    statistics = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", F.col("col").alias("value"))
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    count_cols = ["row_count", "null_count", "distinct_count"]
    return (
        literal_table(spark, column_metadata, _COLUMN_METADATA_SCHEMA)
        .join(statistics, "column_no", "left")
        .fillna(0, count_cols)
        .withColumn("max_length", F.when(F.col("is_text"), F.col("max_length")))
        .select("table_name", "column_name", *count_cols, "max_length")
    )


def _as_text(field: StructField) -> Column:
    # Add zero to normalize -0.0 to 0.0: they are equal but cast to different strings.
    value = F.col(field.name) + 0.0 if field.dataType == DOUBLE else F.col(field.name)
    return value.cast("string")
