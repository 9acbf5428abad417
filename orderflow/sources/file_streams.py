"""Reader configuration for Structured Streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from orderflow.settings import get_max_batch_bytes

# Spark ignores files that are this much older than the newest file. The default is only one week.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, bounded_batches: bool = True
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age and optionally caps micro-batch size."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))
        if bounded_batches
        else reader
    )
