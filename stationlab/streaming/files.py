"""The landing folder as a stream of station files.

The file source remembers, in its checkpoint, every file it has processed: a restart resumes with the files
that landed meanwhile, and a file landing again under the same name is not read twice. The source forgets files
older than ``maxFileAge`` against the newest one; archives deliver months late, so that age is set beyond them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.expressions import file_base_name, nan_to_null
from stationlab.schema import MEASURES, RECORD, SOURCE_FILE, STATION_FILE_SCHEMA, TIME

#: A hundred years: no file is too old to be read, and none is forgotten and read again.
MAX_FILE_AGE = "36500d"

#: How many tasks list the files of a batch, at most. Spark's default of 10,000 makes nearly every file a task of its own.
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def station_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming readings from ``*.parquet`` files in ``landing_dir``, read with the declared schema.

    ``source_file`` is the file's base name, decoded from the URL-encoded path so it matches the delivered name
    exactly; NaN becomes NULL and extra logger columns are never read. The source lists files by its session's settings at
    that time, so the session keeps the lower number of listing tasks that is set here.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS_CONF)) > most:
        spark.conf.set(LISTING_TASKS_CONF, str(most))
    reader = spark.readStream.schema(STATION_FILE_SCHEMA).option("pathGlobFilter", "*.parquet").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(landing_dir)
    name = file_base_name(F.col("_metadata.file_path"))
    return df.select(name.alias(SOURCE_FILE), TIME, RECORD, *[nan_to_null(F.col(m)).alias(m) for m in MEASURES])
