"""CSV files in any encoding whose quoted values may hold line breaks, read in parallel.

A line break ends a record only if an even number of quotes stands before it in
the file. Files are read as lines, in splits of any size; the quotes of each
split are counted, and the counts of the splits before it tell whether it begins
inside a quoted value. So one large file is spread over many tasks, where a
reader that has to start at the first byte would keep it in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.session import new_workspace

# Big-endian is the default of UTF-16; the byte-order mark is dropped.
FIXED_ORDER = {"UTF-16": "UTF-16BE", "UTF-32": "UTF-32BE"}
SPLIT = ["file", "split"]


def encoded_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Every line with its file, split, place and number of quotes, decoded and written once."""
    charset = FIXED_ORDER.get(encoding.upper(), encoding)
    raw = spark.read.option("encoding", charset).option("lineSep", "\n").text(path)
    line = F.decode(F.col("value").cast("binary"), charset)
    # A two-byte unit may hold the byte of a line break; cut there, both parts would be garbled.
    whole = F.octet_length("value") % {"UTF-16": 2, "UTF-32": 4}.get(charset[:6].upper(), 1) == 0
    checked = F.when(whole, line).otherwise(F.raise_error(F.lit(f"a line does not consist of whole {charset} characters")))
    lines = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace(checked, "^\ufeff", "").alias("line"),
    )
    target = new_workspace(spark, "csv-lines")
    lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).write.parquet(target)
    return spark.read.schema("file string, split bigint, place bigint, line string, quotes int").parquet(target)


def joined_records(lines: DataFrame) -> DataFrame:
    """The text of every record but the first of each file, its header."""
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*SPLIT).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy(*SPLIT).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    quotes = lines.groupBy(*SPLIT).agg(F.sum("quotes").alias("n")).select(*SPLIT, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    is_start = (F.col("earlier") + F.coalesce(F.sum("quotes").over(inside), F.lit(0))) % 2 == 0
    starts = lines.join(quotes, SPLIT).withColumn("start", F.when(is_start, F.struct("split", "place"))).drop("earlier")
    # A record that began in an earlier split goes on with the last start there.
    carried = starts.groupBy(*SPLIT).agg(F.max("start").alias("last"), F.min("start").alias("first"))
    carried = carried.select(*SPLIT, F.last("last", ignorenulls=True).over(before).alias("carried"), F.min("first").over(Window.partitionBy("file")).alias("header"))
    named = starts.withColumn("start", F.last("start", ignorenulls=True).over(up_to)).join(carried, SPLIT).withColumn("start", F.coalesce("start", "carried"))
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "line")))["line"]
    records = named.filter(F.col("start") != F.col("header")).groupBy("file", "start").agg(F.array_join(parts, "\n").alias("record"))
    return records.select("file", F.regexp_replace("record", "\r\\z", "").alias("record"))


def read_encoded_csv(spark: SparkSession, path: str, encoding: str, columns: list[str]) -> DataFrame:
    """The text values of ``columns``, character for character, and the ``file`` of each row.

    Every file begins with a header line. Quotes inside quoted values are
    doubled. An empty value is null; blank lines between records are skipped.
    UTF-16 without a byte order in its name is read as big-endian.
    """
    options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    schema = ", ".join(f"`{c}` string" for c in columns)
    records = joined_records(encoded_lines(spark, path, encoding)).filter("record <> ''")
    parsed = records.select("file", F.from_csv("record", schema, options).alias("values"))
    return parsed.select(*[F.nullif(F.col("values")[c], F.lit("")).alias(c) for c in columns], "file")
