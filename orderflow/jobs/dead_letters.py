"""Replay repairable dead-letter messages into silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.operators.repairs import repair_messages
from orderflow.schemas import MESSAGE_FIELDS
from orderflow.sources.folders import Folder
from orderflow.sources.tables import read_table, replace_table


def replay_dead_letters(
    spark: SparkSession, silver_path: str, dead_letter_path: str, journal_path: str
) -> DataFrame:
    """Move repairable dead letters to silver. The `ingest_valid_orders` stream must be stopped.

    Returns every dead letter with the columns from `repair_messages`. These results are written to
    `journal_path` before being applied, so the next call completes an interrupted replay and each
    message ends up in exactly one table. Replay n is written to silver as batch number -n.
    """
    journal = Folder(spark, journal_path)
    replay_number = sum(name.endswith(".done") for name in journal.names()) + 1
    replay_name = f"replay-{replay_number}"
    if not journal.exists(replay_name):
        with journal.drafting(replay_name) as staging_path:
            repair_messages(read_table(spark, dead_letter_path)).write.parquet(
                staging_path
            )
    repair_results = spark.read.parquet(journal.child(replay_name))

    replace_table(
        repair_results.where("repaired").select(*MESSAGE_FIELDS),
        f"{silver_path}/batch_no={-replay_number}",
    )
    unrepaired = repair_results.where(~col("repaired")).drop(
        "repaired", *MESSAGE_FIELDS
    )
    writer = unrepaired.write.option("partitionOverwriteMode", "static")
    writer.parquet(dead_letter_path, mode="overwrite", partitionBy="batch_no")
    # Write an empty batch so the table stays readable when no dead letters remain.
    replace_table(
        unrepaired.drop("batch_no").limit(0),
        f"{dead_letter_path}/batch_no={-replay_number}",
    )
    journal.create_text(f"{replay_name}.done", "")
    return repair_results
