"""Landing files under a declared schema, over files made up for the test."""

from datetime import datetime, timezone

from voltlake.jobs.drops import land_drops
from voltlake.plans.increments import published_runs
from voltlake.session import new_workspace
from voltlake.sinks.bronze import Lake, SourceIdentity

FILES = {
    1: ["customer_id,customer_name,created_date,updated_timestamp,balance_due,active,region_code", "7,Ann,2026-01-02,,1.5,Y,N", "", "8"],
    2: [" Region-Code ,colour,CUSTOMER ID", "N,red,007"],
    3: ["customer_id,active", "9,Y"],
    4: ["customer_id,region_code"],
    5: [None, "9,N"],
    6: [None],
}
OPTIONAL = "active,balance_due,created_date,customer_name"
ALL = "active,balance_due,created_date,customer_id,customer_name,region_code,updated_timestamp"


def test_every_file_lands_whole_or_not_at_all(spark):
    now = datetime(2026, 7, 1, tzinfo=timezone.utc)
    lines = [(i, f"f{i}", f"/f{i}", 1, "csv", n, now, text) for i, file in FILES.items() for n, text in enumerate(file, 1)]
    schema = "file_id long, file_name string, file_path string, file_size long, file_type string, line_no int, modified_at timestamp, line string"
    lake = Lake(spark, new_workspace(spark, "drops-test"))
    report = land_drops(lake, SourceIdentity("drops", "survey", "file", "drops", "full"), spark.createDataFrame(lines, schema), now)
    assert {r.file_id: tuple(r)[1:] for r in report.collect()} == {
        1: ("landed", None, 2),
        2: ("landed", OPTIONAL + ",updated_timestamp", 1),
        3: ("refused", "balance_due,created_date,customer_name,region_code,updated_timestamp", 0),
        4: ("empty", OPTIONAL + ",updated_timestamp", 0),
        5: ("refused", ALL, 0),
        6: ("empty", ALL, 0),
    }
    rows = spark.read.parquet(*published_runs(lake, "drops")).select("customer_id", "region_code", "colour", "active").collect()
    assert sorted(map(tuple, rows), key=str) == [("007", "N", "red", None), ("7", "N", None, "Y"), ("8", None, None, None)]
