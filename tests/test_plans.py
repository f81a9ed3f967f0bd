"""Physical-plan checks: native profiles stay in the JVM and scans read only what they need."""

from __future__ import annotations

import re

from piilens import jobs
from piilens.plans import profiles as P
from piilens.sources import cells as C


def plan_of(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_native_profile_has_no_python_node(spark, sf0001):
    jobs.mount_crm(spark, sf0001)
    cells = C.unpivot_strings(spark, jobs.CRM_PATTERN)
    plan = plan_of(P.profile(cells, jobs.full_recognizers(spark), distinct=True))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_full_scan_reads_only_string_columns(spark, sf0001):
    jobs.mount_crm(spark, sf0001)
    plan = plan_of(C.unpivot_strings(spark, jobs.CRM_PATTERN))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == len(jobs.CRM_TABLES)
    for schema in schemas:
        assert all(field.split(":")[1] == "string" for field in schema.split(","))


def test_sample_reads_only_hashed_and_string_columns(spark, sf0001):
    jobs.mount_crm(spark, sf0001)
    refs = [r for r in C.resolve_tables(spark, jobs.CRM_PATTERN) if r.table == "txn_lines"]
    plan = plan_of(C.table_cells(spark, refs[0], 100))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    types = {field.split(":")[1] for field in schema.split(",")}
    assert types <= {"string", "int", "bigint"}
    assert "TakeOrderedAndProject" in plan


def test_narrowed_sample_equals_the_plain_one(spark):
    from piilens.sources.cells import sample_rows

    # Made-up rows for the test; half of the second table is one repeated row.
    even = spark.range(5000).selectExpr("id", "concat('v', id) as v")
    uneven = even.selectExpr("if(id % 2 = 0, 0, id) as id", "if(id % 2 = 0, null, v) as v")
    for df in (even, uneven, even.limit(30), even.limit(0)):
        for size in (1, 40, 3000):
            plain, narrowed = (sorted(map(str, sample_rows(df, size, splits).collect())) for splits in (10**6, -1))
            assert plain == narrowed
