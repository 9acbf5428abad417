"""Standard layout of the data lake's tables under one root directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderflow.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Lake:
    """Data lake paths under `root`, which can be any Hadoop URI."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in shared scratch storage that lasts until the application ends."""
        return cls(new_scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the path of a table or directory under the root."""
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        """Path of the raw order files."""
        return self.path("bronze/orders")

    @property
    def topic(self) -> str:
        """Path of the directory that simulates a message broker topic."""
        return self.path("bronze/topic")

    @property
    def silver(self) -> str:
        """Path of the batch pipeline's typed orders."""
        return self.path("silver/orders")

    @property
    def stream_silver(self) -> str:
        """Path of the streaming pipeline's typed orders."""
        return self.path("silver/streamed_orders")

    @property
    def gold(self) -> str:
        """Path of the revenue report."""
        return self.path("gold/revenue")

    @property
    def checkpoint(self) -> str:
        """Checkpoint location for streaming ingestion."""
        return self.path("checkpoints/ingest")
