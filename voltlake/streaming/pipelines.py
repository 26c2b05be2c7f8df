"""Structured Streaming pipelines of the loader.

Each pipeline reads a stream of landed files, keeps its progress in a
checkpoint folder and writes through an exactly-once sink, so it can be
stopped and restarted at any point without losing or repeating rows. They
run with ``availableNow`` (process what has landed, then stop) by default,
which suits scheduled runs; pass a processing-time trigger to run always-on.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.text import redact_credentials
from voltlake.sinks.bronze import Lake, SourceIdentity, run_folder, with_lineage
from voltlake.streaming.sinks import folder_sink

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen keys, per-run aggregates) in RocksDB
    on local disk instead of the JVM heap. A restarted query keeps the
    provider recorded in its checkpoint."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over Parquet files landing in ``folder`` (each file once)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="30 seconds")
    return writer.start()


# -- ledger -----------------------------------------------------------------


def ledger_state_stream(events: DataFrame) -> DataFrame:
    """Streaming fold of ledger events into per-run state. Aggregates are
    order-free (min, max, max_by), so arrival order and re-sent copies do
    not change the result; a terminal event always outranks RUNNING."""
    is_terminal = F.col("status").isin("SUCCESS", "FAILED")
    terminal = F.struct("status", "rows_extracted", "rows_written", "target_path", "error_message", "watermark_value")
    agg = events.groupBy("run_id").agg(
        F.max("object_id").alias("object_id"),
        F.max_by(terminal, F.struct(is_terminal.cast("int"), F.col("event_time"), F.col("event_id"))).alias("__t"),
        F.max(is_terminal).alias("__done"),
        F.min("start_time_utc").alias("start_time_utc"),
        F.max("end_time_utc").alias("end_time_utc"),
    )
    done = F.col("__done")
    return agg.select(
        "run_id",
        "object_id",
        F.when(done, F.col("__t.status")).otherwise(F.lit("RUNNING")).alias("status"),
        "start_time_utc",
        "end_time_utc",
        F.when(done, F.col("__t.rows_extracted")).alias("rows_extracted"),
        F.when(done, F.col("__t.rows_written")).alias("rows_written"),
        F.when(done, F.col("__t.target_path")).alias("target_path"),
        redact_credentials(F.when(done, F.col("__t.error_message"))).alias("error_message"),
    )


def start_ledger_stream(events: DataFrame, state: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the current-run table under ``state`` from an event stream.

    Each micro-batch appends the new state of the runs it touched as its own
    folder (rewritten whole if the batch is replayed), so a batch costs in
    proportion to its events, not to the size of the ledger."""
    use_rocksdb_state(events.sparkSession)
    writer = (
        ledger_state_stream(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(folder_sink(state))
    )
    return _run(writer, available_now)


def current_ledger(spark: SparkSession, state: str) -> DataFrame:
    """Current run table: per run, its row from the latest batch that
    touched it (a grouped max over the change folders)."""
    from voltlake.operators.latest import latest_by

    changes = spark.read.parquet(state)
    return latest_by(changes, ["run_id"], "batch_id").drop("batch_id")


# -- de-duplicated landing ------------------------------------------------------


def start_dedup_stream(rows: DataFrame, keys: list[str], target: str, checkpoint: str, available_now: bool = True,
                       time_column: str | None = None, window: str | None = None) -> StreamingQuery:
    """Land a stream keeping the first copy of each key; later copies (in the
    same or any later batch) are dropped by the streaming de-duplication
    state, and the sink writes one folder per batch.

    Every key stays in the state unless ``time_column`` and ``window`` (such as
    "2 hours") are given. Then keys are forgotten once the newest time is more
    than the window past theirs, and rows that arrive later than that are
    dropped, as by a load that re-reads the same window below its mark."""
    use_rocksdb_state(rows.sparkSession)
    if time_column and window:
        first = rows.withWatermark(time_column, window).dropDuplicatesWithinWatermark(keys)
    else:
        first = rows.dropDuplicates(keys)
    writer = first.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(folder_sink(target))
    return _run(writer, available_now)


# -- landed files as bronze runs ------------------------------------------------


def stream_run_id(batch_id: int, query_id: str) -> str:
    """Run id of a micro-batch: derived from the query and batch ids, so a
    replayed batch reuses its run folder."""
    return f"stream{query_id[:8]}-batch{batch_id:08d}"


def complete_files(lake: Lake, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's lines with the header line of every file, wherever it arrived.

    A file's lines may be spread over several batches. Header lines are kept
    in a table of the lake, and lines that come before their file's header
    wait in another until it arrives. Both hold a folder for each batch, and
    only earlier batches are looked up, so a replayed batch gives the same rows.
    """
    kept, waiting = lake.state("file_headers"), lake.state("waiting_lines")
    stored = T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])

    def earlier(path: str) -> DataFrame:
        return batch.sparkSession.read.schema(stored).parquet(path).filter(F.col("batch_id") < batch_id).drop("batch_id")

    heads, body = batch.filter("line_no = 1"), batch.filter("line_no > 1")
    folder_sink(kept)(heads, batch_id)
    known = earlier(kept)
    headed = known.select("file_id").union(heads.select("file_id")).distinct()
    folder_sink(waiting)(body.join(headed, "file_id", "left_anti").select(*batch.columns), batch_id)
    released = earlier(waiting).join(heads.select("file_id").distinct(), "file_id", "left_semi")
    again = known.join(heads.select("file_id"), "file_id", "left_anti").join(body.select("file_id").distinct(), "file_id", "left_semi")
    return batch.unionByName(released).unionByName(again)


def file_batches_sink(lake: Lake, source: SourceIdentity, shape, query_tag: str):
    """A foreachBatch function that lands each micro-batch of file lines as
    one bronze run with its own ledger events."""

    def write(batch: DataFrame, batch_id: int) -> None:
        run_id = stream_run_id(batch_id, query_tag)
        run_ts = datetime.now(timezone.utc)
        # The folder date comes from the batch's files, so a replayed batch
        # lands in the same folder and overwrites it.
        landed_at = batch.agg(F.max("modified_at").alias("t")).first()["t"] or run_ts
        shaped = with_lineage(shape(complete_files(lake, batch, batch_id)), source, run_id, run_ts)
        folder = run_folder(lake.root, source, run_id, landed_at.astimezone(timezone.utc))
        lake.append_event(source, run_id, "RUNNING", run_ts)
        written = Observation(run_id)
        shaped.observe(written, F.count("*").alias("rows")).write.mode("overwrite").option("compression", "snappy").parquet(folder)
        rows = written.get["rows"]
        lake.append_event(
            source, run_id, "SUCCESS", run_ts, end=datetime.now(timezone.utc), rows_extracted=rows, rows_written=rows, target_path=folder
        )

    return write


def start_file_stream(lines: DataFrame, lake: Lake, source: SourceIdentity, shape, checkpoint: str,
                      query_tag: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        lines.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(file_batches_sink(lake, source, shape, query_tag))
    )
    return _run(writer, available_now)
