"""Physical plans: filters reach the Parquet scan, joins are equi-joins, Python runs only
in the user-defined function."""

from __future__ import annotations

from lodestream.plans import hr, ingest, staff, streams_batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_high_earners_pushes_filter_and_prunes_columns(spark, sf):
    text = plan(hr.run_high_earners(spark, sf))
    assert "PushedFilters: [IsNotNull(salary), GreaterThan(salary,70000)" in text
    assert "ReadSchema: struct<emp_no:bigint,salary:int>" in text
    assert "CartesianProduct" not in text


def test_manager_headcount_is_an_equi_join(spark, sf):
    text = plan(hr.run_manager_headcount(spark, sf))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "HashAggregate" in text


def test_no_python_outside_the_udf(spark, sf):
    for df in (hr.run_high_earners(spark, sf), streams_batch.run_track_keywords(spark, sf),
               streams_batch.run_word_count(spark, sf), ingest.run_validate_employee_records(spark, sf),
               streams_batch.run_parse_vmstat(spark, sf)):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "ArrowEvalPython" in plan(hr.run_udf_column(spark, sf))


def test_ordered_limit_is_a_top_k(spark, sf):
    text = plan(hr.run_limit_rows(spark, sf))
    assert "TakeOrderedAndProject" in text


def test_each_record_parser_runs_once_per_row(spark, sf):
    text = plan(ingest.run_validate_employee_records(spark, sf))
    for parser in ("from_csv(", "from_json(", "from_xml("):
        assert text.count(parser) == 1, parser
    assert "Generate inline" in text


def test_vmstat_lines_tokenised_once(spark, sf):
    text = plan(streams_batch.run_parse_vmstat(spark, sf))
    assert text.count("regexp_extract_all(") == 1


def test_high_earners_shuffles_each_side_once_without_broadcast(spark, sf):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = hr.run_high_earners(spark, sf)
        df.write.format("noop").mode("overwrite").save()
        final = df._jdf.queryExecution().executedPlan().toString()
        assert final.count("Exchange hashpartitioning") == 2
        assert "SortMergeJoin" in final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_pay_trend_broadcasts_no_rows_per_day(spark, tmp):
    period = "DATE'1990-01-01' AS from_date", "DATE'9999-01-01' AS to_date"
    spark.range(3).selectExpr("id AS emp_no", "int(id) AS salary", *period).write.parquet(f"{tmp}/salaries.parquet")
    spark.range(3).selectExpr("id AS emp_no", "'d1' AS dept_no", *period).write.parquet(f"{tmp}/dept_emp.parquet")
    df = staff.run_dept_pay_trend(spark, tmp)
    assert "Broadcast" not in plan(df)
    assert {tuple(r)[1:] for r in df.collect()} == {("d1", 3, 1.0, 1.0)} and df.count() == 37
