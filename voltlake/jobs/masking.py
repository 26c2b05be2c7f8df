"""Masking jobs over the customer master."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.jobs import DEFAULT_RUN_ID, DEFAULT_RUN_TS
from voltlake.operators import masking as m
from voltlake.operators import quality as q
from voltlake.plans.runner import published_rows, run_to_bronze, source_identity
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake, with_lineage
from voltlake.sources.tables import read_table

CUSTOMERS = "customer_master"
CUSTOMER_OBJECT = "meterhub_mv_customer_master"
REDACT_COLUMNS = ("name", "addr1", "addr2", "contact")
HASH_COLUMNS = ("email", "tax_id")
PARTIAL_COLUMNS = ("phone", "account_number")
TOKEN_COLUMNS = ("customerid",)
DEFAULT_SALT = "voltlake-salt"
# Set a secret of your own; a value keeps the token that the vault already holds for it.
TOKEN_KEY = os.environ.get("VOLTLAKE_TOKEN_KEY", "voltlake-token-key")


def mask_redact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names and addresses replaced by the redaction constant."""
    return m.apply_masks(read_table(spark, data_dir, CUSTOMERS), redact_cols=REDACT_COLUMNS)


MASK_REDACT_SQL = """
SELECT customerid,
       CASE WHEN name IS NOT NULL THEN '***REDACTED***' END AS name,
       CASE WHEN addr1 IS NOT NULL THEN '***REDACTED***' END AS addr1,
       CASE WHEN addr2 IS NOT NULL THEN '***REDACTED***' END AS addr2,
       CASE WHEN contact IS NOT NULL THEN '***REDACTED***' END AS contact,
       phone, email, account_number, tax_id, load_tstz
FROM customer_master
"""


def mask_hash(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Customer email and tax id replaced by a salted SHA-256 digest."""
    return m.apply_masks(read_table(spark, data_dir, CUSTOMERS), hash_cols=HASH_COLUMNS, salt=salt)


MASK_HASH_SQL = f"""
SELECT customerid, name, addr1, addr2, contact, phone,
       sha256('{DEFAULT_SALT}' || email) AS email, account_number,
       sha256('{DEFAULT_SALT}' || tax_id) AS tax_id, load_tstz
FROM customer_master
"""


def mask_partial(spark: SparkSession, data_dir: str, keep: int = 4) -> DataFrame:
    """Customer phone and account numbers with all but the last characters
    hidden."""
    return m.apply_masks(read_table(spark, data_dir, CUSTOMERS), partial_cols=PARTIAL_COLUMNS, keep=keep)


MASK_PARTIAL_SQL = """
SELECT customerid, name, addr1, addr2, contact,
       CASE WHEN length(phone) > 4 THEN repeat('*', length(phone) - 4) || right(phone, 4)
            ELSE repeat('*', length(phone)) END AS phone,
       email,
       CASE WHEN length(account_number) > 4 THEN repeat('*', length(account_number) - 4) || right(account_number, 4)
            ELSE repeat('*', length(account_number)) END AS account_number,
       tax_id, load_tstz
FROM customer_master
"""


def vault_lake(spark: SparkSession) -> Lake:
    """The lake holding the token vault. It lives at one place under the
    shared folder, so tokens stay the same from run to run."""
    from voltlake.session import shared_root

    return Lake(spark, f"{shared_root(spark)}/voltlake/vault")


def tokenize_with_vault(lake: Lake, df: DataFrame, columns: tuple[str, ...], key: str = TOKEN_KEY) -> DataFrame:
    """Tokenize the columns, first appending tokens for new values to the
    lake's vault table; the data then joins the written vault, so every
    value maps to exactly one token even if tasks are retried."""
    vault_path = lake.state("token_vault")
    for column in columns:
        vault = lake.read_state("token_vault", m.VAULT_SCHEMA_STRUCT)
        m.extend_vault(df, column, vault, key).write.mode("append").parquet(vault_path)
    vault = lake.spark.read.schema(m.VAULT_SCHEMA_STRUCT).parquet(vault_path)
    for column in columns:
        df = m.tokenize(df, column, vault)
    return df


def mask_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids replaced by their vault tokens; values new to the vault
    get new tokens first."""
    return tokenize_with_vault(vault_lake(spark), read_table(spark, data_dir, CUSTOMERS), TOKEN_COLUMNS)


def masked_customers(lake: Lake, raw: DataFrame, salt: str) -> DataFrame:
    masked = m.apply_masks(raw, REDACT_COLUMNS, HASH_COLUMNS, PARTIAL_COLUMNS, salt=salt)
    return tokenize_with_vault(lake, masked, TOKEN_COLUMNS)


def ingest_customer_master_masked(
    spark: SparkSession,
    data_dir: str,
    salt: str = DEFAULT_SALT,
    run_id: str = DEFAULT_RUN_ID,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Full load of the customer master, masked before staging; new tokens
    go to the vault and the manifest records that masking ran."""
    lake = Lake(spark, new_workspace(spark, "customer-masked"))
    source = source_identity(spark, data_dir, CUSTOMER_OBJECT, load_strategy="full")
    masked = masked_customers(vault_lake(spark), read_table(spark, data_dir, CUSTOMERS), salt)
    rows = with_lineage(masked, source, run_id, run_ts)
    result = run_to_bronze(lake, source, rows, run_id, run_ts, masking_applied=True)
    return published_rows(lake, result, rows)


def masking_results(raw: DataFrame, masked: DataFrame, vault: DataFrame) -> DataFrame:
    """Shape and leak checks of masked customer output against the raw rows.

    Partial masks and tokens are compared with their own raw row, found by
    the raw (customerid, load_tstz) through the vault; copies of a raw row
    are identical, so one copy per key is kept. Empty text has nothing to hide.
    """
    tokens = vault.filter(F.col("column_name") == "customerid").select(
        F.col("token").alias("customerid"), F.col("raw_value").alias("__raw_id")
    )
    raw_one = raw.dropDuplicates(["customerid", "load_tstz"]).select(
        F.col("customerid").alias("__raw_id"), "load_tstz", *[F.col(c).alias(f"raw_{c}") for c in PARTIAL_COLUMNS]
    )
    paired = masked.join(tokens, "customerid", "left").join(raw_one, ["__raw_id", "load_tstz"], "left")
    checks = []
    for c in REDACT_COLUMNS:
        checks.append(q.RowCheck("mask_shape", c, F.col(c).isNotNull() & (F.col(c) != F.lit(m.REDACTED_TEXT))))
    for c in HASH_COLUMNS:
        checks.append(q.RowCheck("mask_shape", c, F.col(c).isNotNull() & ~F.col(c).rlike(r"^[0-9a-f]{64}$")))
    for c in PARTIAL_COLUMNS:
        n = F.char_length(F.col(f"raw_{c}"))
        hidden = F.when(n > 4, n - 4).otherwise(n)
        ok = (F.char_length(F.col(c)) == n) & F.substring(F.col(c), 1, hidden).rlike(r"^\**$")
        checks.append(q.RowCheck("mask_shape", c, F.col(c).isNotNull() & ~F.coalesce(ok, F.lit(False))))
    checks.append(
        q.RowCheck(
            "mask_shape",
            "customerid",
            F.col("customerid").isNotNull() & F.coalesce(F.col("customerid") == F.col("__raw_id"), F.lit(False)),
        )
    )
    shape = q.run_row_checks(paired, CUSTOMERS, checks)
    leaks = []
    for c in REDACT_COLUMNS + HASH_COLUMNS + PARTIAL_COLUMNS + TOKEN_COLUMNS:
        raw_values = raw.select(F.col(c).alias("__v")).filter(F.col("__v").isNotNull()).distinct()
        hits = masked.select(F.col(c).alias("__v")).filter(F.col("__v") != "").join(raw_values, "__v", "left_semi")
        failed = hits.agg(F.count(F.lit(1)).alias("failed_rows"))
        leaks.append(q.label(failed, "no_raw_sensitive_in_target", CUSTOMERS, c))
    return q.union_all([shape] + leaks)


def check_masking(spark: SparkSession, data_dir: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Masked customer output checked for shape and for surviving raw values."""
    lake = vault_lake(spark)
    raw = read_table(spark, data_dir, CUSTOMERS)
    masked = masked_customers(lake, raw, salt)
    vault = lake.spark.read.schema(m.VAULT_SCHEMA_STRUCT).parquet(lake.state("token_vault"))
    return masking_results(raw, masked, vault)
