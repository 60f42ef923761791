"""Keep the purchase fact current while purchases arrive as files.

Each micro-batch is repaired, banded, joined to the fixed lookups and aggregated to fact grain, like
the batch job. The upsert into the fact is made idempotent with the batch id:

1. The batch's partial aggregate is written to ``partials/batch_id=<id>`` with overwrite. A batch
   replayed after a restart has the same id and the same input files (the source's offset log
   guarantees it), so it replaces its own earlier partial instead of adding to it.
2. Only the months the batch touched are rebuilt: the partials of those months (all batches) are
   summed and written into the fact with dynamic partition overwrite, so other months stay as they
   are. A crash between the two steps is repaired by the replay, which rebuilds the same months.
3. Every so many batches, all earlier partials are merged into ``merged/before=<id>``. A batch reads the
   newest of these and the few partials since, however long the stream has run. Merged are only batches
   that are committed and so can't be replayed. The partials stay: a merge that is missing or was cut
   short is made again from them.

Progress lives in the stream's checkpoint folder, which must be on storage shared by the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civitas.plans.cleaning import clean_purchases
from civitas.plans.warehouse import (FACT_PURCHASE_KEYS, FactLookups, fact_lookups, fact_purchases_agg,
                                     purchase_price_scale)
from civitas.sources.sinks import path_exists, write_table
from civitas.sources.tables import SCHEMAS

#: So many batches are merged at a time.
BATCHES_PER_MERGE = 50
FACT_COLUMNS = FACT_PURCHASE_KEYS + ["sales_revenue", "units_sold", "sales_count"]
FACT_SCHEMA = """month_id int, company_branch string, category_id bigint, customer_type_id bigint, price_scale string,
    sales_revenue decimal(38,2), units_sold bigint, sales_count bigint"""


def sum_partials(partials: DataFrame) -> DataFrame:
    """One row for each fact key."""
    return (partials.groupBy(*FACT_PURCHASE_KEYS)
            .agg(F.sum("sales_revenue").cast("decimal(38,2)").alias("sales_revenue"),
                 F.sum("units_sold").cast("bigint").alias("units_sold"),
                 F.sum("sales_count").cast("bigint").alias("sales_count"))
            .select(*FACT_COLUMNS))


class PurchaseFactSink:
    """foreachBatch handler that upserts micro-batches into a month-partitioned fact."""

    def __init__(self, lookups: FactLookups, fact_dir: str, state_dir: str, drop_ids=(),
                 batches_per_merge: int = BATCHES_PER_MERGE):
        self.lookups = lookups
        self.fact_dir = fact_dir.rstrip("/")
        self.partials_dir = f"{state_dir.rstrip('/')}/partials"
        self.merged_dir = f"{state_dir.rstrip('/')}/merged"
        self.drop_ids = tuple(drop_ids)
        self.batches_per_merge = batches_per_merge

    def partials(self, spark: SparkSession, end: int) -> DataFrame:
        """Partials of all batches before ``end``, most of them merged."""
        merged = (end - 1) // self.batches_per_merge * self.batches_per_merge
        paths = [f"{self.partials_dir}/batch_id={i}" for i in range(merged, end)]
        # Read with the declared schema: a batch whose rows all drop out has written no files.
        recent = (spark.read.schema(f"{FACT_SCHEMA}, batch_id bigint").option("basePath", self.partials_dir)
                  .parquet(*paths).select(*FACT_COLUMNS))
        return recent.unionByName(read_fact(spark, self.merge(spark, merged))) if merged else recent

    def merge(self, spark: SparkSession, end: int) -> str:
        """Folder with the summed partials of all batches before ``end``, written unless it is complete."""
        path = f"{self.merged_dir}/before={end}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            write_table(sum_partials(self.partials(spark, end)), path, ["month_id"])
        return path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned, _ = clean_purchases(batch, self.drop_ids)
        partial = fact_purchases_agg(purchase_price_scale(cleaned), lookups=self.lookups)
        (partial.write.mode("overwrite").partitionBy("month_id")
         .parquet(f"{self.partials_dir}/batch_id={batch_id}"))
        # A batch whose rows all drop out touches no month, and the dynamic overwrite below then replaces no partition.
        written = spark.read.schema(FACT_SCHEMA).parquet(f"{self.partials_dir}/batch_id={batch_id}")
        touched = written.select("month_id").distinct()
        rebuilt = sum_partials(self.partials(spark, batch_id + 1).join(touched, "month_id", "left_semi"))
        (rebuilt.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month_id")
         .parquet(self.fact_dir))


def start_purchase_fact_stream(spark: SparkSession, landing_dir: str, equipment: DataFrame,
                               customers: DataFrame, staff: DataFrame, fact_dir: str,
                               state_dir: str, files_per_batch: int | None = None,
                               available_now: bool = True, drop_ids=(),
                               batches_per_merge: int = BATCHES_PER_MERGE) -> StreamingQuery:
    """Start the stream over Parquet purchase files landing in ``landing_dir``.

    ``customers`` is the cleaned customer table. ``state_dir`` holds the checkpoint and partials,
    of which ``batches_per_merge`` are merged at a time.
    With ``available_now`` the query processes what has landed and stops.
    """
    reader = spark.readStream.schema(SCHEMAS["purchases"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    # The lookups are fixed for the life of the query: reduce them once and read the written copy
    # in every micro-batch instead of recomputing them.
    state = state_dir.rstrip("/")
    reduced = fact_lookups(equipment, customers, staff)
    lookups = FactLookups(**{name: write_table(df, f"{state}/lookups/{name}")
                             for name, df in reduced.tables().items()})
    sink = PurchaseFactSink(lookups, fact_dir, state, drop_ids, batches_per_merge)
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_fact(spark: SparkSession, fact_dir: str) -> DataFrame:
    """The fact as the stream has written it so far; without any purchases, an empty one."""
    return spark.read.schema(FACT_SCHEMA).parquet(fact_dir).select(*FACT_COLUMNS)
