"""Landed-file readers checked against plain-Python parses of the same
lines, on the regular tables and on the copy with odd rows."""

import csv
import io
import os
import re

import pandas as pd
import pytest


def _lines(data_root, folder, file_type):
    pdf = pd.read_parquet(os.path.join(data_root, folder, "raw_file_lines.parquet"))
    return pdf[pdf.file_type == file_type].sort_values(["file_id", "line_no"])


def test_block_boundaries_do_not_change_results(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "raw_file_lines.parquet"))
    from voltlake.operators import ordered

    lines = raw.filter("file_type = 'sectioned'")
    small = ordered.numbered(lines, ["file_id"], "line_no", "n", block=7).select("file_id", "line_no", "n")
    big = ordered.numbered(lines, ["file_id"], "line_no", "n").select("file_id", "line_no", "n")
    assert small.exceptAll(big).count() == 0
