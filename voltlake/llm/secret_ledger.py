"""Secret scanning of every version of every file, each content once.

Contents are addressed by their digest. A ledger on shared storage holds, for
every pair of content and rule version scanned so far, the spans found. A scan
looks only at pairs that the ledger lacks and then joins the findings back to
every path that ever held the content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.shared import free_name, spread_join
from voltlake.llm.spans import SPANS, Rule, find_spans, sort_spans

# Secrets by kind: assignments of quoted or bare values to telling names,
# cloud access key ids, long hexadecimal strings, private key headers and
# signed web tokens. "hint" is a text without which the pattern can't match.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match, pattern: F.length(F.regexp_extract(match, pattern, 2)) >= 6,
        hint=r"[:=]",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", lambda match, _: F.length(match) >= 20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]+", lambda match, _: F.length(match) >= 24, hint=r"[0-9a-f]{24}"),
)
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="-----BEGIN "),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", hint="eyJ"),
)
RULE_VERSION = "1"
LEDGER = f"blob string, rule_version string, spans {SPANS}"


def blob_id(content: Column) -> Column:
    """The content's address; a null content equals an empty one."""
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def read_ledger(df: DataFrame, path: str) -> DataFrame:
    """The ledger at ``path``, empty if nothing was written there yet."""
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(LEDGER).option("recursiveFileLookup", "true").parquet(path)
    return spark.createDataFrame([], LEDGER)


def scan_new_blobs(versions: DataFrame, ledger: str, rule_version: str = RULE_VERSION, rules: tuple[Rule, ...] = RULES + EXTRA_RULES) -> None:
    """Scan the contents of ``versions`` (content) that the ledger lacks and add them to it."""
    known = read_ledger(versions, ledger).filter(F.col("rule_version") == rule_version).select("blob")
    contents = versions.select(blob_id(F.col("content")).alias("blob"), "content")
    unseen = contents.join(known, "blob", "left_anti").groupBy("blob").agg(F.first("content").alias("content"))
    found = unseen.select("blob", F.lit(rule_version).alias("rule_version"), find_spans(F.col("content"), rules).alias("spans"))
    found.write.parquet(f"{ledger}/scan-{uuid.uuid4().hex}")


def secrets_by_version(versions: DataFrame, ledger: str, rule_version: str = RULE_VERSION, rules: tuple[Rule, ...] = RULES + EXTRA_RULES) -> DataFrame:
    """Every row of ``versions`` (any columns and ``content``) with the spans of its secrets in place of its content.

    A column that is already called ``spans`` is replaced.
    """
    scan_new_blobs(versions, ledger, rule_version, rules)
    # Two scans at once may both add a blob; their findings are equal.
    findings = read_ledger(versions, ledger).filter((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).dropDuplicates(["blob"])
    blob, others = free_name(versions, "blob"), [c for c in versions.columns if c not in ("content", "spans")]
    addressed = versions.select(*others, blob_id(F.col("content")).alias(blob))
    joined = spread_join(addressed, findings.select(F.col("blob").alias(blob), "spans"), [blob], others or [blob], "left")
    return joined.select(*others, sort_spans(F.coalesce("spans", F.array().cast(SPANS))).alias("spans"))
