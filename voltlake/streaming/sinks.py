"""Exactly-once sinks for micro-batch streams.

Every micro-batch writes to a folder named after its batch id with
overwrite, so a batch replayed after a failure rewrites the same folder
instead of adding rows twice; the checkpoint decides which batches exist.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def batch_folder(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/batch_id={batch_id:012d}"


def folder_sink(target: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending each batch as its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(target, batch_id))

    return write
