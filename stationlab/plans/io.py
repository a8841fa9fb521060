"""Writing job outputs: Parquet tables that replace the previous run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), *,
                cluster: bool = False, sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what the previous run wrote there.

    With ``cluster`` the rows are first hash-partitioned by ``partition_by`` so each partition value is one
    file -- right for small tables such as the daily one. For large tables adaptive execution gathers each value's
    rows and splits those that are too many for one task, so files follow the data and not the number of tasks.
    """
    out = df
    if cluster and partition_by:
        out = out.repartition(*partition_by)
    elif partition_by:
        out = out.hint("rebalance", *(F.col(c) for c in partition_by))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("overwrite").option("maxRecordsPerFile", 5_000_000)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back with its declared schema and column order (partition columns included)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_table`, but a table that was never written is empty."""
    try:
        return read_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
