"""Catalog operators on made-up catalog rows and against brute force."""

import os

import pandas as pd
from voltlake.operators import catalog as cat

OBJ = ("object_id string, row_no bigint, source_system string, source_type string, connection_name string, "
       "schema_name string, table_name string, enabled boolean, load_strategy string, query_override string, "
       "incremental_column string, watermark_type string, watermark_operator string, initial_watermark_value string, "
       "late_arriving_overlap string, fetch_size int, target_storage_name string, classification string, "
       "contains_bcsi boolean, contains_pii boolean, encryption_required boolean, masking_required boolean, "
       "raw_payload_retention_days int, access_group string, dq_checks array<string>, primary_key array<string>")
SYS = ("source_system string, row_no bigint, source_type string, default_load_strategy string, default_target_storage string, "
       "default_target_zone string, default_classification string, default_access_group string")
COLS = ("object_id string, ordinal_position int, source_column_name string, target_column_name string, data_type string, "
        "source_data_type string, nullable boolean, primary_key boolean, watermark boolean, mask_policy string, "
        "description string, origin string")
STORE = "storage_name string, storage_type string, encryption_mode string, root_uri string, path_prefix string"


def obj(object_id, row_no=1, system="s1", **kw):
    base = dict(object_id=object_id, row_no=row_no, source_system=system, source_type="database", connection_name=None,
                schema_name="dbo", table_name="T", enabled=True, load_strategy=None, query_override=None,
                incremental_column=None, watermark_type=None, watermark_operator=None, initial_watermark_value=None,
                late_arriving_overlap=None, fetch_size=None, target_storage_name=None, classification=None,
                contains_bcsi=None, contains_pii=None, encryption_required=None, masking_required=None,
                raw_payload_retention_days=None, access_group=None, dq_checks=None, primary_key=None)
    base.update(kw)
    return tuple(base.values())


def col(object_id, pos, name, **kw):
    base = dict(object_id=object_id, ordinal_position=pos, source_column_name=name, target_column_name=None,
                data_type="string", source_data_type=None, nullable=True, primary_key=False, watermark=False,
                mask_policy=None, description=None, origin="declared")
    base.update(kw)
    return tuple(base.values())


def test_resolution_falls_back_object_system_constant(spark):
    # Made-up catalog rows; the later row of o1 restates it.
    objects = spark.createDataFrame([
        obj("o1", 1, load_strategy="full"),
        obj("o1", 2, load_strategy=" ", target_storage_name=" vault ", dq_checks=[" a ", "", None, "b"]),
        obj("o2", 1, system="s2", load_strategy="Incremental", enabled=None),
        obj("o3", 1, enabled=False),
    ], OBJ)
    systems = spark.createDataFrame([
        ("s1", 1, "database", "incremental", "sys_store", "bronze", "confidential", None),
        ("s1", 2, "database", "snapshot", None, "bronze", None, "readers"),
    ], SYS)
    columns = spark.createDataFrame([
        col("o1", 2, "B Col", primary_key=True),
        col("o1", 1, "A", primary_key=True, target_column_name="key_a"),
        col("o1", 3, "C", origin="discovered"),
    ], COLS)
    got = {r.object_id: r for r in cat.resolve(objects, systems, columns).collect()}
    assert set(got) == {"o1", "o2"}
    o1, o2 = got["o1"], got["o2"]
    assert (o1.load_strategy, o1.target_storage_name, o1.classification, o1.access_group) == ("snapshot", "vault", "internal", "readers")
    assert o1.dq_checks == ["a", "b"] and o1.primary_key == ["key_a", "b_col"] and o1.column_count == 2
    assert o1.retention_days == 30 and o1.error is None
    assert o2.load_strategy == "Incremental" and o2.error == "unsupported load strategy"
    assert o2.target_storage_name == "local_bronze" and o2.dq_checks == ["row_count_gt_zero"]


def test_policy_rules(spark):
    objects = spark.createDataFrame([
        obj("a", target_storage_name="nowhere"),
        obj("b", target_storage_name="plain_local", contains_bcsi=True, encryption_required=True),
        obj("c", target_storage_name="kms", masking_required=True),
        obj("d", target_storage_name="kms", masking_required=True),
    ], OBJ)
    systems = spark.createDataFrame([], SYS)
    columns = spark.createDataFrame([col("d", 1, "x", mask_policy=" Hash ")], COLS)
    stores = spark.createDataFrame([
        ("plain_local", "local", "none", "file:///lake", None),
        ("kms", "s3_compatible", "sse_kms", "s3a://b", None),
    ], STORE)
    resolved = cat.resolve(objects, systems, columns)
    got = sorted((r.object_id, r.rule) for r in cat.policy_violations(resolved, objects, columns, stores).collect())
    assert got == [("a", "undefined_storage"), ("b", "bcsi_needs_encryption"), ("b", "bcsi_on_unencrypted_local"),
                   ("c", "masking_without_policy")]


def test_declared_columns_as_a_load_applies_them(spark):
    rows = [
        col("o1", 2, "Meter No", target_column_name="meter", data_type="integer", nullable=False),
        col("o1", 1, "Reading-At", data_type="timestamp", nullable=None),
        col("o1", 3, "SEEN", origin="discovered"),
        col("o2", 1, "other"),
    ]
    got = cat.column_specs(spark.createDataFrame(rows, COLS), "o1")
    assert [(c.name, c.type, c.nullable, c.source_column_name) for c in got] == [
        ("reading_at", "timestamp", True, "Reading-At"), ("meter", "integer", False, "Meter No")
    ]
