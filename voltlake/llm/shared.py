"""Helpers that the corpus operators share: durable intermediates, row numbers, Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltlake.session import new_workspace

# ASCII white space; every other character belongs to a word.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bits of a row number that count the rows of one file; the higher ones number the files.
ROW_BITS = 40
# Parts that the rows of a frequent key are dealt to.
SPREAD = 16


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return a DataFrame that reads it.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that depend on task layout (row numbers) can't change.
    """
    spark = df.sparkSession
    path = new_workspace(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def is_stored(df: DataFrame) -> bool:
    """Whether ``df`` is a table of files as read, without any step after that."""
    return df._jdf.queryExecution().analyzed().getClass().getSimpleName() == "LogicalRelation"


def numbered(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` with a number that names each row for good, and that column's name.

    The number is made of the row's file and its place there, so it stays the
    same however often and in whatever splits the files are read. Identical
    rows and rows with a null or repeated id stay distinct. Only a ``df`` that
    isn't a stored table is written first.
    """
    table = df if is_stored(df) else saved(df, purpose)
    row, file, number = (free_name(df, name) for name in ("row_no", "stored_file", "file_no"))
    place = table.metadataColumn("_metadata")
    # One row for each file. The driver holds the list of files anyway to plan the scan.
    files = table.select(place["file_path"].alias(file)).distinct().withColumn(number, F.row_number().over(Window.orderBy(file)))
    located = table.select("*", place["file_path"].alias(file), place["row_index"].alias(row))
    joined = located.join(F.broadcast(files), file)
    return joined.withColumn(row, F.shiftleft(F.col(number).cast("bigint"), ROW_BITS) + F.col(row)).select(*df.columns, row), row


def spread_join(many: DataFrame, few: DataFrame, keys: list[str], by: list[str], how: str = "inner") -> DataFrame:
    """Join ``many`` rows of a key to its one row in ``few`` without gathering a frequent key in one task.

    The rows of ``many`` are dealt to SPREAD parts by the columns ``by``, and
    every row of ``few`` goes to each part.
    """
    part = free_name(many, "part")
    dealt = many.withColumn(part, F.pmod(F.xxhash64(*by), F.lit(SPREAD)))
    repeated = few.withColumn(part, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))))
    return dealt.join(repeated, [*keys, part], how).drop(part)


def map_texts(
    df: DataFrame,
    text: str,
    make: Callable[[], Callable[[list[str]], list[list]]],
    fields: list[T.StructField],
) -> DataFrame:
    """Replace the column ``text`` by new columns computed from it, batch by batch.

    ``make`` is called once in each task and returns a function from a batch
    of texts (nulls arrive as empty) to one list of values for each of
    ``fields``. The other columns pass through untouched; one that is named
    like a new column is replaced, as by ``withColumn``.
    """
    gone = {text.lower(), *(f.name.lower() for f in fields)}
    kept = [f for f in df.schema.fields if f.name.lower() not in gone]
    names = [f.name for f in kept]
    types = [pa_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            columns = compute([t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()])
            arrays = [batch.column(batch.schema.get_field_index(n)) for n in names]
            arrays += [pa.array(values, type=kind) for values, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names + [f.name for f in fields])

    return df.mapInArrow(run, T.StructType(kept + fields))


def pa_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of the few Spark types that text functions return."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(pa_type(kind.elementType))
    return {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "binary": pa.binary(),
        "boolean": pa.bool_(),
    }[kind.simpleString()]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")
