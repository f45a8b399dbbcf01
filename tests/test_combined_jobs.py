import pytest

from blotter.jobs import combined as jobs
from tests.oracle import assert_same

CASES = [
    ("borough_summary", jobs.BOROUGH_SUMMARY_SQL, True),
    ("monthly_summary_2023", jobs.MONTHLY_SUMMARY_2023_SQL, True),
    ("stored_tables_report_book", jobs.STORED_TABLES_REPORT_BOOK_SQL, False),
    ("stops_around_shootings", jobs.STOPS_AROUND_SHOOTINGS_SQL, True),
    ("placeholder_audit", jobs.PLACEHOLDER_AUDIT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_combined_job_matches_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), folder, sql, ordered=ordered)
