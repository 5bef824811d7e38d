"""Warehouse extracts over JDBC and stored queries with named parameters.

These read a remote database; the comparison itself runs on the tables they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Load the result of ``query`` as a DataFrame, read in parallel when a partition column is given.

    The query is wrapped as a derived table (``dbtable``), since Spark's ``query`` option cannot be
    combined with a partition column.  Credentials belong in ``properties`` and are never logged.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS extract")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def run_sql(spark: SparkSession, text: str, params: dict[str, object]) -> DataFrame:
    """Run a stored query with named parameter markers (``:start_date``) filled in by Spark."""
    return spark.sql(text, args=params)
