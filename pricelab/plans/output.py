"""Writing job results as Parquet tables.

A table is written with ``mode("overwrite")`` through Spark's output
committer: files become visible only when the job commits, so a rerun after a
stop rewrites the same table and never leaves duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelab.session import tables_dir


def table_location(spark: SparkSession, name: str) -> str:
    return f"{tables_dir(spark)}/{name}"


def write_table(df: DataFrame, spark: SparkSession, name: str,
                partition_year_of: str | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` and return the table as written.

    ``partition_year_of`` adds a ``part_year`` directory level from that date
    column, which keeps yearly partitions prunable and lets readers skip
    years.
    """
    path = table_location(spark, name)
    columns = df.columns
    out = df
    writer_parts: list[str] = []
    if partition_year_of:
        # Rows of a year go to few tasks, sized by their bytes, so each year gets few files.
        out = out.withColumn("part_year", F.year(partition_year_of)).hint("rebalance", "part_year")
        writer_parts = ["part_year"]
    if sort_by:
        out = out.sortWithinPartitions(*(writer_parts + sort_by))
    # Replace the whole table, whatever the session's partition overwrite mode.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if writer_parts:
        writer = writer.partitionBy(*writer_parts)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*columns)
