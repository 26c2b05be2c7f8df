"""SQL building blocks shared by the result SQL of the jobs (DuckDB
dialect). They restate the same rules as the DataFrame operators in plain
SQL, so a test can compare the two."""

from voltlake.functions.text import KEYED_SECRET, URL_PASSWORD


def redact_sql(expr: str) -> str:
    pattern = KEYED_SECRET.replace("'", "''")
    keyed = f"regexp_replace({expr}, '{pattern}', '\\1***REDACTED***', 'g')"
    urls = f"regexp_replace({keyed}, '{URL_PASSWORD}', '\\1***REDACTED***@', 'g')"
    return f"substr({urls}, 1, 2000)"


def normalize_name_sql(expr: str) -> str:
    value = f"lower(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'))"
    value = f"regexp_replace({value}, '[\\s-]+', '_', 'g')"
    value = f"regexp_replace({value}, '[^a-z0-9_]', '', 'g')"
    value = f"regexp_replace({value}, '_+', '_', 'g')"
    value = f"regexp_replace({value}, '^_+|_+$', '', 'g')"
    return f"CASE WHEN {value} = '' THEN 'unnamed_column' ELSE {value} END"


def trim_ws_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def blank_null_sql(expr: str) -> str:
    return f"nullif({trim_ws_sql(expr)}, '')"


LEDGER_CTE = f"""
ledger_groups AS (
  SELECT run_id,
         max(object_id) AS object_id, max(source_system) AS source_system,
         max(source_type) AS source_type, max(object_name) AS object_name,
         min(start_time_utc) AS start_time_utc, max(end_time_utc) AS end_time_utc
  FROM run_events GROUP BY run_id
),
ledger_terminal AS (
  SELECT * FROM run_events WHERE status IN ('SUCCESS', 'FAILED')
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1
),
run_ledger_current AS (
  SELECT g.run_id, g.object_id, g.source_system, g.source_type, g.object_name,
         coalesce(t.status, 'RUNNING') AS status, g.start_time_utc, g.end_time_utc,
         t.rows_extracted, t.rows_written, t.target_path,
         {redact_sql('t.error_message')} AS error_message,
         t.watermark_value
  FROM ledger_groups g LEFT JOIN ledger_terminal t USING (run_id)
)"""

CATALOG_OBJECTS_CTE = """
catalog_objects AS (
  SELECT * FROM source_objects
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY row_no DESC) = 1
)"""

CATALOG_SYSTEMS_CTE = """
catalog_systems AS (
  SELECT * FROM source_systems
  QUALIFY row_number() OVER (PARTITION BY source_system ORDER BY row_no DESC) = 1
)"""

CURRENT_MARKS_CTE = """
current_marks AS (
  SELECT object_id, watermark_value, run_id, committed_at_utc FROM watermark_commits
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY committed_at_utc DESC, run_id DESC) = 1
)"""

RESOLVED_CTE = f"""
resolved AS (
  SELECT o.object_id, {trim_ws_sql('o.source_system')} AS source_system,
         coalesce({blank_null_sql('o.load_strategy')}, {blank_null_sql('s.default_load_strategy')}, 'full') AS load_strategy,
         coalesce({blank_null_sql('o.target_storage_name')}, {blank_null_sql('s.default_target_storage')}, 'local_bronze')
           AS target_storage_name,
         coalesce({blank_null_sql('o.classification')}, {blank_null_sql('s.default_classification')}, 'internal') AS classification
  FROM catalog_objects o
  LEFT JOIN catalog_systems s ON {trim_ws_sql('o.source_system')} = {trim_ws_sql('s.source_system')}
  WHERE coalesce(o.enabled, true)
)"""


def mapped_type_sql(expr: str) -> str:
    """Bronze type of a source type name (null stays null)."""
    base = f"regexp_replace(lower({trim_ws_sql(f'split_part({expr}, ' + chr(39) + '(' + chr(39) + ', 1)')}), '\\s+', ' ', 'g')"
    return f"""CASE WHEN {expr} IS NULL THEN NULL
      WHEN {base} = 'bigint' THEN 'bigint'
      WHEN {base} IN ('int', 'integer', 'smallint', 'tinyint') THEN 'integer'
      WHEN {base} IN ('bit', 'boolean', 'bool') THEN 'boolean'
      WHEN {base} IN ('decimal', 'numeric', 'money', 'smallmoney') THEN 'decimal'
      WHEN {base} IN ('float', 'real', 'double precision') THEN 'float'
      WHEN {base} = 'date' THEN 'date'
      WHEN {base} IN ('datetime', 'datetime2', 'smalldatetime', 'datetimeoffset', 'timestamp',
                      'timestamp with time zone', 'timestamp without time zone') THEN 'timestamp'
      ELSE 'string' END"""
