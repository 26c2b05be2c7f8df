"""Masking laws on the customer master and on made-up rows."""

import hashlib
import os

from pyspark.sql import functions as F

from voltlake.jobs import masking
from voltlake.operators import masking as m
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake


def test_partial_mask_examples(spark):
    # Made-up phone and account values, one with a non-ASCII character.
    rows = [("(484) 555-4626",), ("1234",), ("12",), ("",), (None,), ("ñ123456",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(m.partial(F.col("v"))).collect()]
    assert got == ["**********4626", "****", "**", "", None, "***3456"]


def test_hash_is_salted_sha256_of_the_stored_text(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(data_dir, "customer_master.parquet")).collect()
    masked = masking.mask_hash(spark, data_dir, salt="pepper").collect()
    for column in ("email", "tax_id"):
        expected = sorted(
            (hashlib.sha256(("pepper" + getattr(r, column)).encode()).hexdigest() if getattr(r, column) is not None else "")
            for r in raw
        )
        assert sorted(getattr(r, column) or "" for r in masked) == expected


def test_tokens_are_stable_unique_and_reversible_only_through_the_vault(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    lake = Lake(spark, new_workspace(spark, "test-vault"))
    raw = spark.read.parquet(os.path.join(data_dir, "customer_master.parquet"))
    first = masking.tokenize_with_vault(lake, raw, ("customerid",))
    second = masking.tokenize_with_vault(lake, raw, ("customerid",))
    assert first.exceptAll(second).count() == 0
    vault = spark.read.parquet(lake.state("token_vault"))
    assert vault.count() == raw.select("customerid").distinct().count()
    assert vault.select("token").distinct().count() == vault.count()
    assert vault.join(raw, vault.token == raw.customerid, "left_semi").count() == 0


def test_masked_output_passes_its_own_checks(spark, data_root):
    got = {(r.check, r.column): r.failed_rows for r in masking.check_masking(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert all(v == 0 for (check, _), v in got.items() if check == "mask_shape")
    for column in ("name", "addr1", "email", "tax_id", "customerid"):
        assert got[("no_raw_sensitive_in_target", column)] == 0


def test_two_loads_at_once_give_a_value_one_token(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "customerid string")
    empty = spark.createDataFrame([], m.VAULT_SCHEMA_STRUCT)
    first, second = (sorted(m.extend_vault(rows, "customerid", empty, "made-up key").collect()) for _ in range(2))
    assert first == second and len({r.token for r in first}) == 2
    assert first != sorted(m.extend_vault(rows, "customerid", empty, "another key").collect())
    old = spark.createDataFrame([("customerid", "a", "tok_old")], m.VAULT_SCHEMA_STRUCT)
    assert [r.raw_value for r in m.extend_vault(rows, "customerid", old, "made-up key").collect()] == ["b"]


def test_empty_text_is_no_leak(spark, data_root):
    # Made-up customers without a phone number; a short one stays hidden too.
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "customer_master.parquet")).withColumn("phone", F.lit(""))
    lake = Lake(spark, new_workspace(spark, "test-empty-text"))
    masked = masking.masked_customers(lake, raw, "pepper")
    vault = spark.read.schema(m.VAULT_SCHEMA_STRUCT).parquet(lake.state("token_vault"))
    assert masking.masking_results(raw, masked, vault).agg(F.sum("failed_rows")).first()[0] == 0
