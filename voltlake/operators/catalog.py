"""Catalog operators: resolving, classifying and linting source definitions.

The catalog describes every object of the estate (``source_objects``), its
columns (``source_columns``), the source systems and the storage targets.
Objects and columns grow with the estate; systems and storage targets are
fixed-size lookup tables, so only those two are ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.casts import BRONZE_TYPES
from voltlake.functions.text import SAFE_IDENTIFIER, blank_to_null, dedupe_names, normalize_name, strip_ws
from voltlake.operators.latest import catalog_objects, catalog_systems
from voltlake.operators.schema import ColumnSpec

DEFAULT_STORAGE = "local_bronze"
DEFAULT_CLASSIFICATION = "internal"
DEFAULT_ACCESS_GROUP = "data_platform_users"
DEFAULT_RETENTION_DAYS = 30
DEFAULT_CHECKS = ["row_count_gt_zero"]
LOAD_STRATEGIES = ("full", "incremental", "snapshot")

# Source database type names (SQL Server, PostgreSQL, SQLite) and the bronze
# type each maps to, matched on the whole base name (text before '(').
SOURCE_TYPE_MAP = {
    "bigint": "bigint",
    "int": "integer",
    "integer": "integer",
    "smallint": "integer",
    "tinyint": "integer",
    "bit": "boolean",
    "boolean": "boolean",
    "bool": "boolean",
    "decimal": "decimal",
    "numeric": "decimal",
    "money": "decimal",
    "smallmoney": "decimal",
    "float": "float",
    "real": "float",
    "double precision": "float",
    "date": "date",
    "datetime": "timestamp",
    "datetime2": "timestamp",
    "smalldatetime": "timestamp",
    "datetimeoffset": "timestamp",
    "timestamp": "timestamp",
    "timestamp with time zone": "timestamp",
    "timestamp without time zone": "timestamp",
}


def _map_literal() -> Column:
    pairs = []
    for key, value in SOURCE_TYPE_MAP.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def source_type_base(type_text: Column) -> Column:
    """The base type name: text before '(' trimmed, lowercased, inner white
    space collapsed."""
    base = F.lower(strip_ws(F.substring_index(type_text, "(", 1)))
    return F.regexp_replace(base, r"\s+", " ")


def mapped_source_type(type_text: Column) -> Column:
    """Bronze type of a source type name; unknown names map to string and a
    null type stays null."""
    return F.when(type_text.isNotNull(), F.coalesce(F.element_at(_map_literal(), source_type_base(type_text)), F.lit("string")))


def map_source_types(columns: DataFrame) -> DataFrame:
    """One row per distinct source type text with its bronze type and, for
    decimals, the precision and scale written in '(p,s)' or '(p)'."""
    distinct_types = columns.select("source_data_type").filter(F.col("source_data_type").isNotNull()).distinct()
    t = F.col("source_data_type")
    bronze = mapped_source_type(t)
    precision = F.regexp_extract(t, r"\(\s*(\d+)\s*(,\s*(\d+)\s*)?\)", 1)
    scale = F.regexp_extract(t, r"\(\s*(\d+)\s*(,\s*(\d+)\s*)?\)", 3)
    is_decimal = bronze == "decimal"
    return distinct_types.select(
        "source_data_type",
        bronze.alias("bronze_type"),
        F.when(is_decimal & (precision != ""), precision.cast("int")).alias("decimal_precision"),
        F.when(is_decimal & (precision != ""), F.when(scale != "", scale.cast("int")).otherwise(F.lit(0))).alias(
            "decimal_scale"
        ),
    )


def declared_columns(columns: DataFrame) -> DataFrame:
    return columns.filter(F.col("origin") == "declared")


def _mask_named(mask_policy: Column) -> Column:
    """True when a real masking policy is named (not empty, not 'none')."""
    policy = F.lower(strip_ws(mask_policy))
    return F.coalesce(~policy.isin("", "none"), F.lit(False))


def column_names(columns: DataFrame) -> DataFrame:
    """Bronze column name of every declared column, unique per object.

    Columns are numbered per object by ordinal (nulls last, then source
    name); a base name already used in the object gets ``_2``, ``_3`` ...
    until unused. Naming needs the object's columns in order, so they are
    gathered per object; an object's width is bounded by its source table.
    """
    rows = declared_columns(columns).select(
        "object_id",
        "ordinal_position",
        "source_column_name",
        normalize_name(F.col("source_column_name")).alias("base_name"),
    )
    ordered = rows.groupBy("object_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("ordinal_position").isNull().alias("k0"),
                    F.col("ordinal_position").alias("k1"),
                    F.col("source_column_name").alias("k2"),
                    F.col("base_name").alias("base_name"),
                )
            )
        ).alias("cols")
    )
    named = ordered.select(
        "object_id", "cols", dedupe_names(F.transform("cols", lambda c: c["base_name"])).alias("names")
    )
    return named.select("object_id", F.posexplode("cols").alias("pos", "c"), "names").select(
        "object_id",
        F.col("c.k1").alias("ordinal_position"),
        F.col("c.k2").alias("source_column_name"),
        F.col("c.base_name").alias("base_name"),
        F.element_at("names", F.col("pos") + 1).alias("column_name"),
    )


def _best_per_match(columns: DataFrame) -> DataFrame:
    """Per object, origin and match name, the row with the smallest ordinal."""
    keyed = columns.withColumn("match_name", normalize_name(F.col("source_column_name")))
    payload = [c for c in keyed.columns if c not in ("object_id", "origin", "match_name")]
    order = F.struct(
        F.col("ordinal_position").isNull(),
        F.col("ordinal_position"),
        F.col("source_column_name"),
        F.col("target_column_name"),
        F.col("data_type"),
        F.col("source_data_type"),
    )
    return (
        keyed.groupBy("object_id", "origin", "match_name")
        .agg(F.min_by(F.struct(*payload), order).alias("__r"))
        .select("object_id", "origin", "match_name", *[F.col(f"__r.{c}").alias(c) for c in payload])
    )


def _declared_type(data_type: Column, source_data_type: Column) -> Column:
    declared = F.lower(strip_ws(data_type))
    return (
        F.when(declared.isin(*BRONZE_TYPES), declared)
        .when(mapped_source_type(source_data_type).isNotNull(), mapped_source_type(source_data_type))
        .otherwise(F.lit("string"))
    )


def schema_policies(columns: DataFrame, objects: DataFrame) -> DataFrame:
    """Effective bronze schema of each database object under the explicit,
    infer and hybrid modes."""
    db = objects.filter(F.lower(strip_ws(F.col("source_type"))) == "database").select("object_id")
    best = _best_per_match(columns).join(db, "object_id", "left_semi")
    name = F.coalesce(blank_to_null(F.col("target_column_name")), F.col("match_name"))
    declared = best.filter(F.col("origin") == "declared").select(
        "object_id",
        "match_name",
        name.alias("column_name"),
        _declared_type(F.col("data_type"), F.col("source_data_type")).alias("data_type"),
        F.lit("declared").alias("origin"),
    )
    discovered = best.filter(F.col("origin") == "discovered").select(
        "object_id",
        "match_name",
        name.alias("column_name"),
        F.coalesce(mapped_source_type(F.col("source_data_type")), F.lit("string")).alias("data_type"),
        F.lit("discovered").alias("origin"),
    )
    explicit = declared.withColumn("mode", F.lit("explicit"))
    infer = discovered.withColumn("mode", F.lit("infer"))
    hybrid = (
        declared.unionByName(discovered.join(declared, ["object_id", "match_name"], "left_anti"))
        .withColumn("mode", F.lit("hybrid"))
    )
    return explicit.unionByName(infer).unionByName(hybrid).select(
        "mode", "object_id", "match_name", "column_name", "data_type", "origin"
    )


def column_specs(columns: DataFrame, object_id: str) -> list[ColumnSpec]:
    """The columns declared for one object, in their order, as a load applies them. Columns may be null unless declared otherwise."""
    best = _best_per_match(columns.filter(F.col("object_id") == object_id)).filter(F.col("origin") == "declared")
    rows = best.select(
        F.coalesce(blank_to_null(F.col("target_column_name")), F.col("match_name")).alias("name"),
        _declared_type(F.col("data_type"), F.col("source_data_type")).alias("type"),
        F.coalesce("nullable", F.lit(True)).alias("nullable"),
        "source_column_name",
    )
    return [ColumnSpec(**r.asDict()) for r in rows.orderBy(best["ordinal_position"].asc_nulls_last(), "name").collect()]


def schema_drift(columns: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between an object's declared and
    discovered schemas (objects having both)."""
    best = _best_per_match(columns)
    both = (
        best.groupBy("object_id")
        .agg(F.count_distinct("origin").alias("n"))
        .filter(F.col("n") == 2)
        .select("object_id")
    )
    declared = best.filter(F.col("origin") == "declared").select(
        "object_id", "match_name", F.lower(strip_ws(F.col("data_type"))).alias("declared_type"), F.lit(True).alias("d")
    )
    discovered = best.filter(F.col("origin") == "discovered").select(
        "object_id", "match_name", mapped_source_type(F.col("source_data_type")).alias("discovered_type"), F.lit(True).alias("s")
    )
    joined = declared.join(discovered, ["object_id", "match_name"], "full_outer").join(both, "object_id", "left_semi")
    change = (
        F.when(F.col("d").isNull(), F.lit("added"))
        .when(F.col("s").isNull(), F.lit("removed"))
        .when(~F.col("declared_type").eqNullSafe(F.col("discovered_type")), F.lit("retyped"))
    )
    return joined.select(
        "object_id", "match_name", change.alias("change"), "declared_type", "discovered_type"
    ).filter(F.col("change").isNotNull())


def resolve(objects_raw: DataFrame, systems_raw: DataFrame, columns: DataFrame, with_disabled: bool = False) -> DataFrame:
    """Run settings of every enabled object (enabled true or null), or of all objects.

    Values fall back from the object's current row to its source system's
    current row to a constant; text is trimmed and empty text is missing. An
    unsupported load strategy keeps the row and sets ``error``.
    """
    objects = catalog_objects(objects_raw).filter(F.coalesce(F.col("enabled"), F.lit(True)) | F.lit(with_disabled))
    systems = catalog_systems(systems_raw).select(
        strip_ws(F.col("source_system")).alias("__sys"),
        blank_to_null(F.col("source_type")).alias("sys_source_type"),
        blank_to_null(F.col("default_load_strategy")).alias("sys_load_strategy"),
        blank_to_null(F.col("default_target_storage")).alias("sys_storage"),
        blank_to_null(F.col("default_classification")).alias("sys_classification"),
        blank_to_null(F.col("default_access_group")).alias("sys_access_group"),
    )
    declared = declared_columns(columns)
    keyed = declared.withColumn("match_name", normalize_name(F.col("source_column_name")))
    pk_name = F.coalesce(blank_to_null(F.col("target_column_name")), F.col("match_name"))
    col_stats = keyed.groupBy("object_id").agg(
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.array_sort(
            F.collect_set(
                F.when(
                    F.col("primary_key") == F.lit(True),
                    F.struct(
                        F.col("ordinal_position").isNull().alias("k0"),
                        F.col("ordinal_position").alias("k1"),
                        pk_name.alias("name"),
                    ),
                )
            )
        ).alias("__pk"),
    )
    # Source systems are a fixed-size lookup table (one row per system).
    joined = objects.join(
        F.broadcast(systems), strip_ws(objects["source_system"]) == systems["__sys"], "left"
    ).join(col_stats, "object_id", "left")
    strategy = F.coalesce(blank_to_null(F.col("load_strategy")), F.col("sys_load_strategy"), F.lit("full"))
    checks = F.filter(F.transform(F.col("dq_checks"), lambda c: strip_ws(c)), lambda c: c.isNotNull() & (c != ""))
    checks = F.when(F.coalesce(F.size(checks), F.lit(0)) > 0, checks).otherwise(
        F.array(*[F.lit(c) for c in DEFAULT_CHECKS])
    )
    pk_names = F.filter(F.transform(F.col("__pk"), lambda s: s["name"]), lambda n: n.isNotNull())
    pk_names = F.array_distinct(pk_names)
    return joined.select(
        "object_id",
        strip_ws(F.col("source_system")).alias("source_system"),
        F.coalesce(blank_to_null(F.col("source_type")), F.col("sys_source_type")).alias("source_type"),
        strategy.alias("load_strategy"),
        F.coalesce(blank_to_null(F.col("target_storage_name")), F.col("sys_storage"), F.lit(DEFAULT_STORAGE)).alias(
            "target_storage_name"
        ),
        F.coalesce(blank_to_null(F.col("classification")), F.col("sys_classification"), F.lit(DEFAULT_CLASSIFICATION)).alias(
            "classification"
        ),
        F.coalesce(blank_to_null(F.col("access_group")), F.col("sys_access_group"), F.lit(DEFAULT_ACCESS_GROUP)).alias(
            "access_group"
        ),
        F.coalesce(F.col("raw_payload_retention_days"), F.lit(DEFAULT_RETENTION_DAYS)).cast("int").alias("retention_days"),
        checks.alias("dq_checks"),
        F.coalesce(pk_names, F.array().cast("array<string>")).alias("primary_key"),
        F.coalesce(F.col("column_count"), F.lit(0)).cast("int").alias("column_count"),
        F.when(~strategy.isin(*LOAD_STRATEGIES), F.lit("unsupported load strategy")).alias("error"),
    )


def object_name(object_id: Column, source_system: Column, table_name: Column) -> Column:
    """The object's short name used in folder paths: its table name
    lowercased, else its id without the source-system prefix."""
    system = strip_ws(source_system)
    prefix = F.concat(system, F.lit("_"))
    short = F.when(object_id.startswith(prefix), F.substring(object_id, F.length(system) + 2, F.length(object_id)))
    return F.coalesce(F.lower(blank_to_null(table_name)), short, object_id)


def policy_violations(resolved: DataFrame, objects_raw: DataFrame, columns: DataFrame, storages: DataFrame) -> DataFrame:
    """Objects whose security settings their storage cannot satisfy.

    Rules: undefined_storage; bcsi_needs_encryption (BCSI that requires
    encryption on storage without it); bcsi_on_unencrypted_local;
    masking_without_policy (masking required but no declared column names a
    policy). Flags come from the object's current row, null as false.
    """
    flags = catalog_objects(objects_raw).select(
        "object_id",
        F.coalesce(F.col("contains_bcsi"), F.lit(False)).alias("bcsi"),
        F.coalesce(F.col("encryption_required"), F.lit(False)).alias("enc_required"),
        F.coalesce(F.col("masking_required"), F.lit(False)).alias("mask_required"),
    )
    masked = (
        declared_columns(columns)
        .filter(_mask_named(F.col("mask_policy")))
        .select("object_id")
        .distinct()
        .withColumn("has_mask", F.lit(True))
    )
    # Storage targets are a fixed-size lookup table.
    store = F.broadcast(
        storages.select(
            F.col("storage_name").alias("__store"),
            F.col("storage_type"),
            (F.col("encryption_mode") != "none").alias("encrypted"),
        )
    )
    base = (
        resolved.filter(F.col("error").isNull())
        .select("object_id", F.col("target_storage_name").alias("storage_name"))
        .join(flags, "object_id", "left")
        .join(masked, "object_id", "left")
        .join(store, F.col("storage_name") == F.col("__store"), "left")
    )
    defined = F.col("__store").isNotNull()
    rules = F.array(
        F.when(~defined, F.lit("undefined_storage")),
        F.when(defined & F.col("bcsi") & F.col("enc_required") & ~F.col("encrypted"), F.lit("bcsi_needs_encryption")),
        F.when(
            defined & F.col("bcsi") & (F.col("storage_type") == "local") & ~F.col("encrypted"),
            F.lit("bcsi_on_unencrypted_local"),
        ),
        F.when(F.col("mask_required") & F.col("has_mask").isNull(), F.lit("masking_without_policy")),
    )
    return base.select("object_id", F.explode(rules).alias("rule"), "storage_name").filter(F.col("rule").isNotNull())


def classify(columns: DataFrame) -> DataFrame:
    """Flag special declared columns and roll the flags up per object."""
    d = declared_columns(columns)
    desc = F.lower(strip_ws(F.col("description")))
    masking = _mask_named(F.col("mask_policy"))

    def has(text: str) -> Column:
        return F.coalesce(desc.contains(text), F.lit(False))

    pii = masking | has("pii")
    bcsi = has("bcsi")
    src = blank_to_null(F.col("source_column_name"))
    tgt = blank_to_null(F.col("target_column_name"))
    rename = F.coalesce(
        src.isNotNull()
        & tgt.isNotNull()
        & (F.lower(src) != F.lower(tgt))
        & (F.translate(F.lower(src), " -", "__") != F.lower(tgt)),
        F.lit(False),
    )
    note = has("cast") | has("format=") | has("candidate")
    reasons = F.concat_ws(
        ",",
        F.when(F.col("primary_key") == F.lit(True), F.lit("primary_key")),
        F.when(F.col("watermark") == F.lit(True), F.lit("watermark")),
        F.when(masking, F.lit("masking")),
        F.when(pii, F.lit("pii")),
        F.when(bcsi, F.lit("bcsi")),
        F.when(rename, F.lit("rename")),
        F.when(note, F.lit("type_or_semantic_note")),
    )
    flagged = d.select("object_id", reasons.alias("reasons"), pii.alias("pii"), bcsi.alias("bcsi"), masking.alias("masking"))
    return flagged.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count_if(F.col("reasons") != "").alias("special_columns"),
        F.bool_or("pii").alias("contains_pii"),
        F.bool_or("bcsi").alias("contains_bcsi"),
        F.bool_or("masking").alias("masking_required"),
        F.when(F.bool_or("bcsi"), F.lit("bcsi")).alias("classification"),
    )


def lint(objects_raw: DataFrame, columns: DataFrame) -> DataFrame:
    """Findings per object: fail-level and warn-level catalog problems."""
    objects = catalog_objects(objects_raw)
    declared = declared_columns(columns)
    col_stats = declared.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_cols"),
        F.bool_or(F.coalesce(F.col("primary_key"), F.lit(False))).alias("has_pk"),
        F.bool_or(F.coalesce(F.col("watermark"), F.lit(False))).alias("has_wm"),
        F.bool_or(_mask_named(F.col("mask_policy"))).alias("has_mask"),
    )
    o = objects.join(col_stats, "object_id", "left")
    is_db = F.lower(strip_ws(F.col("source_type"))) == "database"
    incremental = F.lower(strip_ws(F.col("load_strategy"))) == "incremental"
    pk_listed = F.coalesce(F.size(F.filter("primary_key", lambda k: blank_to_null(k).isNotNull())), F.lit(0)) > 0

    def unsafe(field: str) -> Column:
        value = F.col(field)
        return F.when(value.isNotNull() & (value != "") & ~value.rlike(SAFE_IDENTIFIER), F.lit(field))

    secret = F.coalesce(
        F.col("connection_name").rlike(r"(?i)(password|pwd=|secret|token|credential|api[ _-]?key)"), F.lit(False)
    )

    def finding(name: str, level: str, detail: str | None = None) -> Column:
        return F.struct(
            F.lit(name).alias("finding"), F.lit(level).alias("level"), F.lit(detail).cast("string").alias("detail")
        )

    no_table = is_db & blank_to_null(F.col("table_name")).isNull() & blank_to_null(F.col("query_override")).isNull()
    no_policy = F.coalesce(F.col("masking_required"), F.lit(False)) & ~F.coalesce(F.col("has_mask"), F.lit(False))
    object_findings = F.array(
        F.when(no_table, finding("missing_table", "fail")),
        F.when(F.col("n_cols").isNull(), finding("no_columns", "fail")),
        F.when(unsafe("schema_name").isNotNull(), finding("unsafe_identifier", "fail", "schema_name")),
        F.when(unsafe("table_name").isNotNull(), finding("unsafe_identifier", "fail", "table_name")),
        F.when(unsafe("incremental_column").isNotNull(), finding("unsafe_identifier", "fail", "incremental_column")),
        F.when(no_policy, finding("masking_without_policy", "fail")),
        F.when(~F.coalesce(F.col("has_pk"), F.lit(False)) & ~pk_listed, finding("no_primary_key", "warn")),
        F.when(incremental & ~F.coalesce(F.col("has_wm"), F.lit(False)), finding("no_watermark", "warn")),
        F.when(secret, finding("secret_in_connection", "warn", "connection_name")),
    )
    per_object = o.select("object_id", F.explode(object_findings).alias("f")).filter(F.col("f").isNotNull()).select(
        "object_id", F.col("f.finding").alias("finding"), F.col("f.level").alias("level"), F.col("f.detail").alias("detail")
    )
    dtype = F.lower(strip_ws(F.col("data_type")))
    bad_type = declared.filter(dtype.isNotNull() & (dtype != "") & ~dtype.isin(*BRONZE_TYPES)).select(
        "object_id", F.lit("unsupported_type").alias("finding"), F.lit("fail").alias("level"),
        F.col("source_column_name").alias("detail"),
    )
    dup = (
        declared.select("object_id", F.lower(strip_ws(F.col("source_column_name"))).alias("detail"))
        .groupBy("object_id", "detail")
        .count()
        .filter(F.col("count") > 1)
        .select("object_id", F.lit("duplicate_column").alias("finding"), F.lit("warn").alias("level"), "detail")
    )
    return per_object.unionByName(bad_type).unionByName(dup).distinct()


def pii_exposure(columns: DataFrame, resolved: DataFrame, storages: DataFrame) -> DataFrame:
    """Declared personal-data columns without a mask, and BCSI columns of
    objects whose resolved storage is unencrypted or undefined."""
    d = declared_columns(columns)
    desc = F.lower(F.col("description"))
    store = F.broadcast(storages.select(F.col("storage_name").alias("__store"), "encryption_mode"))
    target = resolved.select("object_id", "target_storage_name").join(
        store, F.col("target_storage_name") == F.col("__store"), "left"
    )
    unencrypted = F.coalesce(F.col("encryption_mode") == "none", F.lit(True))
    rows = d.join(target, "object_id", "left").select(
        "object_id",
        "source_column_name",
        F.explode(
            F.array(
                F.when(F.coalesce(desc.contains("pii"), F.lit(False)) & ~_mask_named(F.col("mask_policy")), F.lit("pii_unmasked")),
                F.when(F.coalesce(desc.contains("bcsi"), F.lit(False)) & unencrypted, F.lit("bcsi_unencrypted")),
            )
        ).alias("exposure"),
    )
    return rows.filter(F.col("exposure").isNotNull()).distinct()


def load_plan(columns: DataFrame, objects: DataFrame) -> DataFrame:
    """The columns that each database object publishes, with type and mask: the hybrid schema and the
    policy of the declared column in use ('none' if it has none)."""
    declared = _best_per_match(columns).filter(F.col("origin") == "declared")
    masks = declared.select("object_id", "match_name", F.lower(blank_to_null(F.col("mask_policy"))).alias("mask_policy"))
    hybrid = schema_policies(columns, objects).filter(F.col("mode") == "hybrid")
    return hybrid.join(masks, ["object_id", "match_name"], "left").select(
        "object_id", "match_name", "column_name", "data_type", F.coalesce("mask_policy", F.lit("none")).alias("mask_policy")
    )
