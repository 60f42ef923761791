"""Load stop times as they arrive, typed like the batch staging, into the typed table.

The file sink commits each micro-batch in its metadata log together with the checkpoint, so a
batch replayed after a restart is written once; readers of the table see committed files only.
A value that cannot be cast fails the micro-batch and stops the query, as it fails the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civitas.sources.gtfs import STOP_TIMES_COLUMNS, STOP_TIMES_TEXT_SCHEMA, stage_stop_times


def start_stop_times_load(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          source_format: str = "parquet", files_per_batch: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Stream text stop-times files from ``landing_dir`` (Parquet or headed CSV) into ``table_dir``."""
    reader = spark.readStream.schema(STOP_TIMES_TEXT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source_format == "csv":
        stream = reader.option("header", True).option("escape", '"').csv(landing_dir)
    else:
        stream = reader.format(source_format).load(landing_dir)
    writer = (stage_stop_times(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_dir)


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*STOP_TIMES_COLUMNS)
