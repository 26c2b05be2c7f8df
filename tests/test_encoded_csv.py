"""CSV files in several encodings, made up for the test, cut into splits at any place."""

import csv
import io
import os
from collections import Counter

import pytest

from voltlake.session import new_workspace
from voltlake.sources.encoded_csv import read_encoded_csv

VALUES = ["plain", "two\nlines", "a \"quoted\" word,\n\nand \"\n\"", " space ", "0012", "back\\slash", "", "é", "x\r\ny", "\n", "," * 40]


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-8", "UTF-16"])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_values_return_unchanged_from_every_split(spark, encoding, ending):
    rows = [(VALUES[i % 11], VALUES[i * 7 % 11], str(i)) for i in range(400)]
    folder = new_workspace(spark, "encoded").removeprefix("file:")
    os.makedirs(folder)
    for part in (0, 1):
        text = io.StringIO(newline="")
        csv.writer(text, lineterminator=ending).writerows([("a", "b", "n"), *rows[part::2]])
        mark, charset = ("\ufeff", "UTF-16BE") if encoding == "UTF-16" else ("", encoding)
        with open(f"{folder}/{part}.csv", "wb") as file:
            file.write((mark + text.getvalue()).encode(charset))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    try:
        found = read_encoded_csv(spark, folder, encoding, ["a", "b", "n"]).drop("file").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert Counter(map(tuple, found)) == Counter(tuple(v or None for v in row) for row in rows)
