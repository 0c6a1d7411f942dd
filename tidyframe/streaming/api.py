"""Records from API page responses as they reach the log.

Pages may arrive late, twice, or before earlier pages of their run. Each
micro-batch (``foreachBatch``):

1. stores its pages, copies collapsed, in a folder for each run;
2. decides completeness for the runs this batch touched, reading the folders of
   these runs and no other: what earlier batches held does not slow it down;
3. emits the records of runs that just became complete and were not emitted
   before, and records those run ids in an emitted-runs table.

Every table is written to a ``batch_id=N`` partition by overwrite, and a batch
reads only partitions of earlier batches plus its own pages, so replaying a
batch after a failure rewrites the same rows instead of adding them twice. State
that cannot be read fails the batch, and Spark runs it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyframe.operators.checks import parquet_if_written
from tidyframe.sources import api_log


def _partition(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _hold(arrived: DataFrame, base: str, batch_id: int) -> DataFrame:
    """Stores the batch's pages by run, and returns all pages held of these runs up to now.

    The driver sees the ids of the runs in one batch, which the stream's trigger bounds.
    """
    spark, by_run = arrived.sparkSession, arrived.withColumns({"run": F.col("fetch_id"), "batch_id": F.lit(batch_id)})
    (
        by_run.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run", "batch_id")
        .parquet(base)
    )
    runs = [row["fetch_id"] for row in arrived.select("fetch_id").distinct().collect()]
    if not runs:
        return arrived
    held = spark.read.schema(by_run.schema).option("basePath", base).parquet(*[f"{base}/run={run}" for run in runs])
    return held.where(F.col("batch_id") <= batch_id).drop("run", "batch_id")


def release_complete_runs(state: str, sink: str):
    """A ``foreachBatch`` function holding pages under ``state`` and writing records to ``sink``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held_base, emitted_base = f"{state}/pages", f"{state}/emitted"
        pages = api_log.unique_pages(_hold(api_log.unique_pages(batch), held_base, batch_id))

        complete = api_log.run_status(pages).where("complete").select("fetch_id", "short_at")
        emitted = parquet_if_written(spark, emitted_base, "fetch_id bigint, short_at bigint, batch_id bigint")
        if emitted is not None:
            earlier = emitted.where(F.col("batch_id") < batch_id).select("fetch_id")
            complete = complete.join(earlier, "fetch_id", "left_anti")
        complete.write.mode("overwrite").parquet(_partition(emitted_base, batch_id))
        released = spark.read.parquet(_partition(emitted_base, batch_id))

        records = api_log.fields_of_pages(api_log.pages_of_runs(pages, released))
        records.write.mode("overwrite").parquet(_partition(sink, batch_id))

    return process


def start_record_release(
    log_stream: DataFrame, state: str, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = log_stream.writeStream.foreachBatch(release_complete_runs(state, sink)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def released_records(spark: SparkSession, sink: str) -> DataFrame:
    """Everything released so far, without the batch partition column."""
    return spark.read.parquet(sink).drop("batch_id")
