"""Bronze sink: Parquet runs, manifests and ledger events.

A run writes its Parquet files straight into its bronze folder. While they are
written, an ``Observation`` collects the row count (and the new high-water mark
when there is one) on the executors, so checks need no second pass. The run
becomes visible with its SUCCESS event, which carries the mark too. Readers take
run folders and marks from the ledger alone, so a run that broke off before that
event is ignored whole, and nothing has to be renamed, which on an object store
would copy all data.
"""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.functions.text import redact_credentials

ZONE = "bronze"

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("start_time_utc", T.TimestampType()),
        T.StructField("end_time_utc", T.TimestampType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("watermark_value", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("load_strategy", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("target_files", T.ArrayType(T.StringType())),
        T.StructField("created_at_utc", T.TimestampType()),
        T.StructField("classification", T.StringType()),
        T.StructField("contains_bcsi", T.BooleanType()),
        T.StructField("contains_pii", T.BooleanType()),
        T.StructField("encryption_required", T.BooleanType()),
        T.StructField("masking_required", T.BooleanType()),
        T.StructField("masking_policy_applied", T.BooleanType()),
        T.StructField("storage_encryption_mode", T.StringType()),
        T.StructField("schema_mode", T.StringType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("write_mode", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class SourceIdentity:
    """Who a run loads: the values stamped on every row and path."""

    object_id: str
    source_system: str
    source_type: str
    object_name: str
    load_strategy: str
    classification: str | None = None
    contains_bcsi: bool = False
    contains_pii: bool = False
    encryption_required: bool = False
    masking_required: bool = False
    storage_encryption_mode: str | None = None


def new_run_id(now: datetime | None = None) -> str:
    """Run id ``yyyyMMddTHHmmssffffffZ-<8 hex>`` in UTC."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def iso_utc(ts: datetime) -> str:
    """ISO-8601 text of a UTC time, as stamped in ``_ingest_timestamp_utc``."""
    return ts.astimezone(timezone.utc).isoformat()


def with_lineage(df: DataFrame, source: SourceIdentity, run_id: str, run_ts: datetime) -> DataFrame:
    """Append the six lineage columns (literals, so they cost nothing)."""
    return df.withColumns(
        {
            "_ingest_run_id": F.lit(run_id),
            "_ingest_timestamp_utc": F.lit(iso_utc(run_ts)),
            "_source_system": F.lit(source.source_system),
            "_source_type": F.lit(source.source_type),
            "_source_object": F.lit(source.object_name),
            "_load_strategy": F.lit(source.load_strategy),
        }
    )


def bronze_run_path(
    root: Column, prefix: Column, source_type: Column, source_system: Column, object_name: Column, start: Column, run_id: Column
) -> Column:
    """The run folder: root, optional prefix, then the Hive-style layout
    ``bronze/source_type=/source_system=/object=/ingest_year=/ingest_month=/ingest_day=/run_id=/``."""
    base = F.when(F.coalesce(prefix, F.lit("")) != "", F.concat(root, F.lit("/"), prefix)).otherwise(root)
    return F.concat(
        base,
        F.lit(f"/{ZONE}/source_type="),
        source_type,
        F.lit("/source_system="),
        source_system,
        F.lit("/object="),
        object_name,
        F.lit("/ingest_year="),
        F.date_format(start, "yyyy"),
        F.lit("/ingest_month="),
        F.date_format(start, "MM"),
        F.lit("/ingest_day="),
        F.date_format(start, "dd"),
        F.lit("/run_id="),
        run_id,
        F.lit("/"),
    )


def object_folder(root: str, source: SourceIdentity) -> str:
    """The folder that holds all runs of one object."""
    return f"{root.rstrip('/')}/{ZONE}/source_type={source.source_type}/source_system={source.source_system}/object={source.object_name}"


def run_folder(root: str, source: SourceIdentity, run_id: str, run_ts: datetime) -> str:
    ts = run_ts.astimezone(timezone.utc)
    return f"{object_folder(root, source)}/ingest_year={ts:%Y}/ingest_month={ts:%m}/ingest_day={ts:%d}/run_id={run_id}/"


def state_rows(df: DataFrame, schema: T.StructType, source: SourceIdentity, **values: Column) -> DataFrame:
    """One row of a state table for each row of ``df``: ``values`` first, then the source's own settings, else null."""
    known = {name: F.lit(value) for name, value in vars(source).items()} | values
    return df.select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


@dataclass
class WrittenRun:
    path: str
    rows: int
    mark: object | None


class Lake:
    """A bronze root plus its state tables (ledger events, manifests,
    quarantine and the token vault), all plain Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Appends to one state table share its commit folder, so runs that
        # share a lake from several threads append one at a time.
        self._append_lock = threading.Lock()

    # -- paths ---------------------------------------------------------
    def state(self, name: str) -> str:
        return f"{self.root}/_state/{name}"

    # -- filesystem ----------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hadoop_path

    def list_files(self, path: str) -> list[str]:
        fs, folder = self._fs_path(path)
        if not fs.exists(folder):
            return []
        return sorted(
            str(s.getPath().toString())
            for s in fs.listStatus(folder)
            if s.isFile() and not s.getPath().getName().startswith(("_", "."))
        )

    # -- data ----------------------------------------------------------
    def write_run(self, df: DataFrame, path: str, mark_column: str | None = None, max_records_per_file: int = 5_000_000) -> WrittenRun:
        """Write a run's rows to its folder as snappy Parquet, observing the
        row count and the mark column's maximum on the way."""
        obs = Observation(f"run_{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if mark_column:
            metrics.append(F.max(F.col(mark_column)).alias("mark"))
        (
            df.observe(obs, *metrics)
            .write.mode("errorifexists")
            .option("compression", "snappy")
            .option("maxRecordsPerFile", max_records_per_file)
            .parquet(path)
        )
        got = obs.get
        return WrittenRun(path=path, rows=int(got.get("rows", 0) or 0), mark=got.get("mark"))

    # -- state tables --------------------------------------------------
    def _append(self, name: str, rows: list[tuple], schema: T.StructType) -> None:
        self.append_rows(name, self.spark.createDataFrame(rows, schema))

    def append_rows(self, name: str, df: DataFrame) -> None:
        """Append to a state table in one file, so that all rows appear at once or not at all."""
        with self._append_lock:
            df.coalesce(1).write.mode("append").parquet(self.state(name))

    def read_state(self, name: str, schema: T.StructType) -> DataFrame:
        fs, folder = self._fs_path(self.state(name))
        if not fs.exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.state(name))

    def append_event(
        self,
        source: SourceIdentity,
        run_id: str,
        status: str,
        start: datetime,
        end: datetime | None = None,
        rows_extracted: int | None = None,
        rows_written: int | None = None,
        target_path: str | None = None,
        error_message: str | None = None,
        watermark_value: str | None = None,
    ) -> None:
        self.append_events(
            [(source, run_id, status, start, end, rows_extracted, rows_written, target_path, error_message, watermark_value)]
        )

    def append_events(self, events: list[tuple]) -> None:
        """Append ledger events in one write. Each event is (source, run_id,
        status, start, end, rows_extracted, rows_written, target_path,
        error_message, watermark_value); error text is redacted on the way."""
        now = datetime.now(timezone.utc)
        base_id = int(now.timestamp() * 1_000_000)
        rows = []
        for i, (source, run_id, status, start, end, extracted, written, path, error, mark) in enumerate(events):
            rows.append(
                (base_id + i, run_id, source.object_id, source.source_system, source.source_type, source.object_name,
                 status, now, start, end, extracted, written, path, error, mark)
            )
        df = self.spark.createDataFrame(rows, EVENT_SCHEMA).withColumn(
            "error_message", redact_credentials(F.col("error_message"))
        )
        self.append_rows("run_events", df)

    def append_manifest(
        self,
        source: SourceIdentity,
        run_id: str,
        rows_extracted: int,
        rows_written: int,
        target_files: list[str],
        masking_policy_applied: bool = False,
        schema_mode: str | None = None,
        column_count: int | None = None,
        write_mode: str | None = None,
        truncated: bool = False,
        run_path: str | None = None,
    ) -> None:
        """Append the run's manifest to the manifests table and, when the run
        folder is given, write it beside the data as ``_manifest`` JSON
        (hidden from data readers by its leading underscore)."""
        row = (
            run_id,
            source.object_id,
            source.source_system,
            source.source_type,
            source.object_name,
            source.load_strategy,
            rows_extracted,
            rows_written,
            target_files,
            datetime.now(timezone.utc),
            source.classification,
            source.contains_bcsi,
            source.contains_pii,
            source.encryption_required,
            source.masking_required,
            masking_policy_applied,
            source.storage_encryption_mode,
            schema_mode,
            column_count,
            write_mode,
            truncated,
        )
        manifest = self.spark.createDataFrame([row], MANIFEST_SCHEMA)
        self.append_rows("manifests", manifest)
        if run_path:
            manifest.coalesce(1).write.mode("overwrite").json(run_path.rstrip("/") + "/_manifest")
