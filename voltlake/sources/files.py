"""Reading landed files straight from storage, and XML records.

``files_as_lines`` turns files matching a path (and an optional glob) into
the line table the landed-file readers work on: one row per line with file
provenance from Spark's hidden ``_metadata`` column and a line number. Big
files are still split across tasks; line numbers follow each file's split
order and are assigned per block, so no file is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.functions.text import python_dedupe
from voltlake.operators.json_shape import flat_name
from voltlake.operators.ordered import carry_forward, numbered
from voltlake.sources.landed import lines_of, provenance


def files_as_lines(spark: SparkSession, path: str, file_type: str, pattern: str | None = None) -> DataFrame:
    """Lines of every file under ``path`` (matching ``pattern``), as
    (file_id, file_path, file_name, file_type, line_no, line, file_size,
    modified_at). A missing path is an error."""
    reader = spark.read.format("text")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    raw = reader.load(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("__pos"),
    ).withColumn("file_id", F.xxhash64("file_path"))
    lined = numbered(raw, ["file_id"], "__pos", "line_no")
    return lined.select(
        "file_id", "file_path", "file_name", F.lit(file_type).alias("file_type"), "line_no", "line", "file_size", "modified_at"
    )


def xml_records(raw_lines: DataFrame, row_tag: str, file_type: str = "xml") -> DataFrame:
    """One text per ``<row_tag>`` element of landed XML files, with the
    file's provenance. Lines are grouped per element (an element's size is
    bounded), not per file."""
    lines = lines_of(raw_lines, file_type).filter(F.col("line").isNotNull())
    starts = F.when(F.col("line").rlike(rf"<{row_tag}(\s|>|/>)"), F.col("line_no"))
    tagged = carry_forward(lines.withColumn("__start", starts), ["file_id"], "line_no", "__start", "__record")
    grouped = tagged.filter(F.col("__record").isNotNull()).groupBy("file_id", "__record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("__lines"),
        F.first("file_path").alias("file_path"),
        F.first("file_name").alias("file_name"),
        F.first("file_size").alias("file_size"),
        F.first("modified_at").alias("modified_at"),
    )
    text = F.concat_ws("\n", F.transform("__lines", lambda x: x["line"]))
    pattern = rf"(?s)<{row_tag}(?:\s[^>]*?)?(?:/>|>.*?</{row_tag}>)"
    elements = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return grouped.select(F.explode(elements).alias("record_xml"), *provenance())


def xml_document_records(files: DataFrame, row_tag: str) -> DataFrame:
    """One text per ``<row_tag>`` element of landed XML files held whole in ``content``, with provenance."""
    pattern = rf"(?s)<{row_tag}(?:\s[^>]*?)?(?:/>|>.*?</{row_tag}>)"
    without_comments = F.regexp_replace("content", r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->", "$1")
    elements = F.regexp_extract_all(without_comments, F.lit(pattern), F.lit(0))
    return files.select(F.explode(elements).alias("record_xml"), *provenance())


def _leaves(dtype: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out: list[tuple[str, ...]] = []
    for field in dtype.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out += _leaves(field.dataType, path)
        else:
            out.append(path)
    return out


def xml_shapes(records: DataFrame) -> DataFrame:
    """The distinct element structures of XML records, with one letter for every value."""
    texts = F.regexp_replace("record_xml", r"(?s)<!\[CDATA\[.*?\]\]>", "v")
    attributes = F.regexp_replace(texts, r"""=\s*("[^"]*"|'[^']*')""", '="v"')
    shape = F.regexp_replace(attributes, r">[^<>]*[^<>\s][^<>]*<", ">v<")
    return records.select(shape.alias("shape")).distinct()


def xml_record_schema(records: DataFrame, row_tag: str) -> T.StructType | None:
    """Element schema found from all records, of which only the distinct shapes
    reach the driver. Values stay text, as landed, so codes keep their leading zeros."""
    shapes = sorted(r["shape"] for r in xml_shapes(records).collect())
    if not shapes:
        return None
    spark = records.sparkSession
    wrapped = "<rows>" + "".join(shapes) + "</rows>"
    ddl = spark.range(1).select(F.schema_of_xml(F.lit(wrapped), {"inferSchema": "false"}).alias("s")).first()["s"]
    probe = spark.range(1).select(F.from_xml(F.lit(wrapped), ddl).alias("x"))
    element = probe.schema["x"].dataType[row_tag].dataType
    return element.elementType if isinstance(element, T.ArrayType) else element


def xml_rows(records: DataFrame, row_tag: str) -> DataFrame:
    """Flat text rows of XML records: nested elements and attributes
    flattened with '_' (attribute markers dropped)."""
    schema = xml_record_schema(records, row_tag)
    if schema is None:
        return records.select(*provenance_names(records))
    parsed = records.withColumn("__x", F.from_xml("record_xml", schema))
    paths = _leaves(schema)
    names = python_dedupe([flat_name(tuple(p.lstrip("_") for p in path)) for path in paths])
    cols = [F.col("__x." + ".".join(f"`{p}`" for p in path)).alias(name) for path, name in zip(paths, names)]
    return parsed.select(*cols, *provenance_names(records))


def provenance_names(df: DataFrame) -> list[str]:
    return [c for c in ("source_file_path", "source_file_name", "source_file_size", "source_file_modified_time") if c in df.columns]
