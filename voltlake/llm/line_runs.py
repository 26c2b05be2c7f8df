"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

An index on shared storage holds, for each line, the number of documents that
have it. Every batch of documents adds one sorted run. When a level has FAN_OUT
runs, they are merged into one run of the next level, so that an index of n
batches has about log(n) runs. A line that one run already knows to be common
needs no more counting: a new batch is merged with each run in key order and
adds only the lines that no run has settled.

Runs are bucketed by hash and sorted, so the merge reads them in place and
shuffles the new batch only.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.llm.shared import WHITE_SPACE, free_name, numbered, spread_join
from voltlake.session import new_workspace

MIN_DOCS = 10
FAN_OUT = 3
BATCHES = 4
KEYS = ["hi", "lo"]
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUN = "hi bigint, lo bigint, n_docs bigint"
LOG = "version bigint, run string, level int, buckets int"


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space around them, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE.decode()))
    # lower() knows more letters than A-Z, but not in plain ASCII, where it is faster.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def split_lines(text: Column) -> Column:
    """The lines of a text; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """The index at ``path``: how many documents have each line, up to what makes it common."""

    def __init__(self, spark: SparkSession, path: str, min_docs: int = MIN_DOCS):
        self.spark, self.path, self.min_docs = spark, path, min_docs

    def runs(self) -> list[tuple[int, str, int, int]]:
        """The rows of the newest version of the log; a run that isn't there was never finished or is merged."""
        try:
            log = self.spark.read.schema(LOG).parquet(f"{self.path}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        newest = log.agg(F.max("version")).first()[0]
        return [tuple(row) for row in log.filter(F.col("version") == newest).orderBy("run").collect()]

    def read(self, run: str, buckets: int) -> DataFrame:
        """A run as a bucketed table. The catalog forgets it at once; the files stay."""
        name = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {name} ({RUN}) USING parquet "
            f"CLUSTERED BY (hi, lo) SORTED BY (hi, lo) INTO {buckets} BUCKETS LOCATION '{self.path}/{run}'"
        )
        table = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return table

    def write(self, dealt: DataFrame, buckets: int) -> str:
        """Write ``dealt``, whose partitions are the buckets, as a new run."""
        run, name = f"run-{uuid.uuid4().hex}", f"line_run_{uuid.uuid4().hex}"
        dealt.write.bucketBy(buckets, *KEYS).sortBy(*KEYS).option("path", f"{self.path}/{run}").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def add(self, counts: DataFrame) -> None:
        """Add a batch of (hi, lo, n_docs), without the lines that a run knows to be common."""
        runs = self.runs()
        version = runs[0][0] + 1 if runs else 0
        buckets = runs[0][3] if runs else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        for _, run, _, n in runs:
            counts = counts.join(self.read(run, n).filter(F.col("n_docs") >= self.min_docs), KEYS, "left_anti")
        held = [(run, level) for _, run, level, _ in runs] + [(self.write(counts.repartition(buckets, *KEYS), buckets), 0)]
        level = 0
        while len(full := [run for run, at in held if at == level]) >= FAN_OUT:
            merged = self.write(self.totals(full, buckets), buckets)
            held = [(run, at) for run, at in held if at != level] + [(merged, level + 1)]
            level += 1
        log = self.spark.createDataFrame([(version, run, at, buckets) for run, at in held], LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def totals(self, runs: list[str], buckets: int) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of bucketed columnar scans for bucketed, which it isn't.
        together = self.spark.read.schema(RUN).parquet(*[f"{self.path}/{run}" for run in runs])
        return together.repartition(buckets, *KEYS).groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """The hashes of all lines that at least ``min_docs`` documents have."""
        runs = self.runs()
        return self.totals([run for _, run, _, _ in runs], runs[0][3]).filter(F.col("n_docs") >= self.min_docs).select(*KEYS)


def hashed_lines(rows: DataFrame, row: str, text: str) -> DataFrame:
    """Row, place and 128-bit hash of every line that isn't blank."""
    lines = rows.select(F.col(row).alias("row_no"), F.posexplode(split_lines(F.col(text))).alias("place", "line"))
    keyed = lines.select("row_no", "place", line_key(F.col("line")).alias("key"))
    # The second hash has another seed: the hash of the constant before the key.
    hashed = keyed.select("row_no", "place", F.length("key").alias("size"), F.xxhash64("key").alias("hi"), F.xxhash64(F.lit(0), "key").alias("lo"))
    return hashed.filter("size > 0").drop("size")


def drop_common_lines(docs: DataFrame, text: str = "text", min_docs: int = MIN_DOCS, index: str | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents have, in any of them.

    Adds ``n_lines``, the lines before, and ``n_dropped``; columns of these
    names are replaced. A null text becomes an empty one, a single empty line;
    blank lines always stay. A line repeated in one document counts once, rows
    with equal ids count as documents of their own. With the path of an
    ``index`` the lines of earlier batches there count as well.
    """
    spark = docs.sparkSession
    table, row = numbered(docs, "line-rows")
    path = new_workspace(spark, "hashed-lines")
    batch = F.pmod("row_no", F.lit(BATCHES)).alias("batch")
    hashed_lines(table, row, text).select("*", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("row_no bigint, place int, hi bigint, lo bigint, batch int").parquet(path)
    runs = LineRuns(spark, index or new_workspace(spark, "line-runs"), min_docs)
    for number in range(BATCHES):
        once = lines.filter(F.col("batch") == number).select("row_no", *KEYS).distinct()
        runs.add(once.groupBy(*KEYS).agg(F.count("*").alias("n_docs")))
    dropped = spread_join(lines.select("row_no", "place", *KEYS), runs.common(), KEYS, ["row_no"]).groupBy("row_no").agg(F.collect_list("place").alias("places"))

    found = free_name(table, "common_lines")
    split = table.withColumn(text, split_lines(F.col(text)))
    joined = split.join(dropped.select(F.col("row_no").alias(row), F.col("places").alias(found)), row, "left")
    every = F.sequence(F.lit(0), F.size(text) - 1)
    kept = F.transform(F.array_except(every, F.col(found)), lambda place: F.get(F.col(text), place))
    return joined.select(
        *[c for c in docs.columns if c not in (text, "n_lines", "n_dropped")],
        F.array_join(F.when(F.col(found).isNull(), F.col(text)).otherwise(kept), "\n").alias(text),
        F.size(text).cast("bigint").alias("n_lines"),
        F.coalesce(F.size(found), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
