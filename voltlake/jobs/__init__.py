"""Ready-to-run jobs over a folder of landed tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one Parquet dataset per table) and returns a DataFrame. Jobs
with side effects (bronze writes, manifests, ledger events, mark commits)
write under a fresh folder of the session's shared checkpoint folder and
return what they published, read back from storage.

Where a job's result can be stated in SQL, the SQL sits beside it as a
``*_SQL`` constant (DuckDB dialect, tables as views under their own names);
the tests compare the two.
"""

from datetime import datetime, timezone

DEFAULT_RUN_ID = "20260701T000000000000Z-0000c0de"
DEFAULT_RUN_TS = datetime(2026, 7, 1, tzinfo=timezone.utc)
