"""Writers for result tables.

Writes replace a whole table folder; incremental jobs use partition overwrite
so that a retried batch rewrites exactly the partitions it owns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.option("compression", "zstd").parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and return a DataFrame reading it back.

    The written table cuts the lineage: later stages and retries read files on
    shared storage instead of recomputing the shuffles that produced them.
    """
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)
