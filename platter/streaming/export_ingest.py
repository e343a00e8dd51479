"""Ingest catalog export files as they land in a folder.

Landing files hold the records of export files (columns of ``export_text``). Every micro-batch must
carry the header of each export file it contains: either each landing file is one whole export
file, or one that landed in several parts is read in a single batch. A batch is
parsed with the same expressions as ``read_export_csv``; good rows and quarantined records
are written to ``batch=<id>`` folders that a replay of the same batch overwrites, and the
file source's checkpoint makes sure a landed file is never read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platter.plans.exports import OUTPUT_COLUMNS, typed_records
from platter.sources.export_records import quarantine_reason, well_formed
from platter.sources.tables import EXPORT_TEXT_SCHEMA
from pyspark.sql import functions as F


def ingest_export_files(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int | None = 1) -> None:
    """Run the ingest stream over every file landed so far (resumes from its checkpoint).

    Without ``files_per_batch`` all new files are one batch.
    """
    reader = spark.readStream.schema(EXPORT_TEXT_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        recs = typed_records(batch).persist()
        recs.where(well_formed()).select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/rows/batch={batch_id}"
        )
        recs.select("file_name", "record_no", quarantine_reason().alias("reason"), "text").where(
            F.col("reason").isNotNull()
        ).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        recs.unpersist()

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{out_dir}/_chk")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").select(*OUTPUT_COLUMNS)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").select("file_name", "record_no", "reason", "text")
