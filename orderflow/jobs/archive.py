"""Compact small order files into a few files (packs) per day, preserving line-level lineage.

An archive is itself a bronze directory. Each run atomically adds a subdirectory:

    run-0003/0003-2026-07-01-0.json   raw lines only
    run-0003/origins/*.parquet        lineage for each line
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from orderflow.functions.text import BYTE_ORDER_MARK
from orderflow.functions.times import utc_date
from orderflow.operators.joins import lookup_join
from orderflow.operators.order_lines import split_lines
from orderflow.sources.bronze import read_raw_orders, read_stored_lines
from orderflow.sources.folders import Folder
from orderflow.sources.scratch import staged

_LINEAGE_DIR = "origins"


def archive_files(files: DataFrame, archive: str, pack_bytes: int = 256 << 20) -> None:
    """Archive the non-blank lines of each `*.json` file, skipping file names already archived.

    Each pack holds about `pack_bytes` of whole files that landed on the same UTC date. The run is
    committed only if the row count read back by the batch loader matches the input line count.
    """
    spark = files.sparkSession
    archive_dir = Folder(spark, archive)
    files = files.where(col("file_name").endswith(".json"))
    previous_runs = [
        int(name.removeprefix("run-"))
        for name in archive_dir.names()
        if name.startswith("run-")
    ]
    if previous_runs:
        archived_files = _read_lineage(spark, archive).select("file_name").distinct()
        files = files.join(archived_files, "file_name", "left_anti")
    lines = split_lines(files)
    line_count = lines.count()
    run_number = f"{max(previous_runs, default=0) + 1:04d}"
    if previous_runs and not line_count:
        return

    run_name = f"run-{run_number}"
    with staged(
        _assign_packs(lines, run_number, pack_bytes)
    ) as packed_lines, archive_dir.drafting(run_name) as staging_path:
        _write_packs(packed_lines, Folder(spark, staging_path))
        has_bom = col("raw_line").startswith(BYTE_ORDER_MARK).alias("is_marked")
        lineage = packed_lines.select("*", has_bom, lit(run_name).alias("run")).drop(
            "raw_line"
        )
        lineage.write.parquet(f"{staging_path}/{_LINEAGE_DIR}")
        if (
            written_count := read_raw_orders(spark, staging_path).count()
        ) != line_count:
            raise RuntimeError(
                f"the packs for {archive} hold {written_count} orders, not {line_count}"
            )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return each archived `raw_line` with its lineage and location (`pack_name`, `pack_line`)."""
    archived_lines = read_stored_lines(spark, archive).select(
        col("file_name").alias("pack"), col("line_no").alias("pack_line"), "raw_line"
    )
    # Restore the byte order mark that line readers strip from the start of a file.
    stripped_bom = when(col("is_marked") & (col("pack_line") == 1), BYTE_ORDER_MARK)
    return archived_lines.join(
        _read_lineage(spark, archive), ["pack", "pack_line"]
    ).select(
        "file_name",
        "line_no",
        "landed_at",
        concat_ws("", stripped_bom, "raw_line").alias("raw_line"),
        concat_ws("/", "run", "pack").alias("pack_name"),
        col("pack_line").cast("bigint"),
    )


def _read_lineage(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.parquet(f"{archive}/run-*/{_LINEAGE_DIR}")


def _assign_packs(lines: DataFrame, run_number: str, pack_bytes: int) -> DataFrame:
    """Assign each line a `pack` and a `pack_line` number. Days with more data get more packs."""
    dated_lines = lines.withColumn("day", utc_date("landed_at"))
    n_packs = ceil(F.sum(octet_length("raw_line") + 1) / pack_bytes).alias("n_packs")
    bucket = pmod(xxhash64("file_name"), "n_packs")
    pack_name = concat(concat_ws("-", lit(run_number), "day", bucket), lit(".json"))
    pack_window = Window.partitionBy("pack").orderBy("file_name", "line_no")
    return (
        lookup_join(dated_lines, dated_lines.groupBy("day").agg(n_packs), ["day"])
        .select(
            "file_name", "line_no", "landed_at", "raw_line", pack_name.alias("pack")
        )
        .withColumn("pack_line", row_number().over(pack_window))
    )


def _write_packs(packed_lines: DataFrame, run_dir: Folder) -> None:
    """Write one partition directory per pack, then rename its single file to the pack name."""
    temp_dir = run_dir.new_name("parts")
    sorted_lines = packed_lines.repartition("pack").sortWithinPartitions(
        "pack", "pack_line"
    )
    writer = sorted_lines.select("pack", "raw_line").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("pack").text(run_dir.child(temp_dir), compression="none")
    for partition_dir in run_dir.names(temp_dir):
        [part_file] = run_dir.names(f"{temp_dir}/{partition_dir}")
        run_dir.rename(
            f"{temp_dir}/{partition_dir}/{part_file}",
            partition_dir.removeprefix("pack="),
        )
    run_dir.discard_own(keep=set())
