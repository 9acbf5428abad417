"""A directory of numbered Parquet deliveries that supports batch and streaming reads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.sources.file_streams import create_file_stream_reader
from orderflow.sources.folders import Folder

_DELIVERY = "delivery"

# Small row groups let multiple tasks decode one file in parallel.
_ROW_GROUP_BYTES = 4 << 20


class FolderFeed:
    """An append-only, single-writer feed partitioned by delivery number.

    Streams process a backlog in bounded micro-batches. `options` are passed to the file source.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, {_DELIVERY} bigint"
        self._options = options or {}

    def last_delivery(self) -> int:
        """Return the latest delivery number (1-based), or 0 if there are no deliveries."""
        delivery_numbers = (
            int(name.removeprefix(f"{_DELIVERY}=")) for name in self._folder.names()
        )
        return max(delivery_numbers, default=0)

    def deliver(self, df: DataFrame) -> None:
        """Write `df` as the next delivery partition."""
        path = self._folder.child(f"{_DELIVERY}={self.last_delivery() + 1}")
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)

    def read(self) -> DataFrame:
        """Read all existing deliveries as a batch DataFrame."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder.path)
            .drop(_DELIVERY)
        )

    def stream(self, after: int = 0, in_order: bool = False) -> DataFrame:
        """Stream existing and new deliveries numbered above `after`, pruning earlier partitions.

        Files within a delivery are unordered, so `in_order` disables the default size limit to
        read each delivery in a single micro-batch.
        """
        self._folder.create()
        bounded_batches = not in_order and "maxFilesPerTrigger" not in self._options
        reader = create_file_stream_reader(self._spark, bounded_batches).options(
            **self._options
        )
        df = reader.schema(self._schema).parquet(self._folder.path)
        return df.where(col(_DELIVERY) > after).drop(_DELIVERY)
