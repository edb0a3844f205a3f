"""Each job that has an equivalent SQL statement returns the same rows as DuckDB running that SQL over the
same tables, at sf0.01 and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from lodestream.plans import hr, reports, staff, streams_batch
from tests.conftest import assert_same, duck_for

CASES = [
    (hr.run_high_earners, hr.HIGH_EARNERS_SQL),
    (hr.run_employee_titles, hr.EMPLOYEE_TITLES_SQL),
    (hr.run_dept_headcount, hr.DEPT_HEADCOUNT_SQL),
    (hr.run_manager_headcount, hr.MANAGER_HEADCOUNT_SQL),
    (hr.run_sql_view, hr.MANAGER_HEADCOUNT_SQL),
    (hr.run_full_name, hr.FULL_NAME_SQL),
    (hr.run_cast_columns, hr.CAST_COLUMNS_SQL),
    (hr.run_stringify_fill, hr.STRINGIFY_FILL_SQL),
    (hr.run_limit_rows, hr.LIMIT_ROWS_SQL),
    (hr.run_write_parquet, hr.WRITE_PARQUET_SQL),
    (staff.run_staff_directory, staff.STAFF_DIRECTORY_SQL),
    (staff.run_dept_pay_trend, staff.DEPT_PAY_TREND_SQL),
    (staff.run_career_timeline, staff.CAREER_TIMELINE_SQL),
    (reports.run_phrase_trends, reports.PHRASE_TRENDS_SQL),
    (streams_batch.run_parse_vmstat, streams_batch.PARSE_VMSTAT_SQL),
    (streams_batch.run_drop_headers, streams_batch.DROP_HEADERS_SQL),
    (streams_batch.run_filter_contains, streams_batch.FILTER_CONTAINS_SQL),
    (streams_batch.run_project_posts, streams_batch.PROJECT_POSTS_SQL),
    (streams_batch.run_format_created_at, streams_batch.FORMAT_CREATED_AT_SQL),
    (streams_batch.run_round_event_time, streams_batch.ROUND_EVENT_TIME_SQL),
    (streams_batch.run_track_keywords, streams_batch.TRACK_KEYWORDS_SQL),
    (streams_batch.run_tokenize, streams_batch.TOKENIZE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    folder = str(data_dir / scale)
    assert_same(job(spark, folder), duck_for(folder).execute(sql).fetchall())
