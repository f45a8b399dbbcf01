import pytest

from blotter.jobs import force as jobs
from tests.oracle import assert_same

CASES = [
    ("force_merge_load", jobs.FORCE_PAIRS_SQL, False),
    ("force_pairs_keyless", jobs.FORCE_PAIRS_KEYLESS_SQL, False),
    ("force_clean_exports", jobs.CLEAN_FORCE_INCIDENTS_SQL, False),
    ("force_by_basis", jobs.FORCE_BY_BASIS_SQL, False),
    ("force_suspicious", jobs.FORCE_SUSPICIOUS_SQL, True),
    ("force_black_crime_in_progress", jobs.FORCE_BLACK_CRIME_IN_PROGRESS_SQL, True),
    ("force_hispanic_suspicious", jobs.FORCE_HISPANIC_SUSPICIOUS_SQL, True),
    ("force_asian_suspicious", jobs.FORCE_ASIAN_SUSPICIOUS_SQL, True),
    ("force_cohort_counts", jobs.FORCE_COHORT_COUNTS_SQL, False),
    ("force_gender_by_type", jobs.FORCE_GENDER_BY_TYPE_SQL, False),
    ("force_value_profile", jobs.FORCE_VALUE_PROFILE_SQL, True),
    ("force_distinct_values", jobs.FORCE_DISTINCT_VALUES_SQL, False),
    ("force_subjects_per_incident", jobs.FORCE_SUBJECTS_PER_INCIDENT_SQL, False),
    ("force_unmatched_subjects", jobs.FORCE_UNMATCHED_SUBJECTS_SQL, False),
    ("force_injury_by_force_type", jobs.FORCE_INJURY_BY_FORCE_TYPE_SQL, False),
    ("force_by_borough_and_type", jobs.FORCE_BY_BOROUGH_AND_TYPE_SQL, False),
    ("force_by_month", jobs.FORCE_BY_MONTH_SQL, True),
    ("force_incidents_upsert_latest", jobs.FORCE_INCIDENTS_UPSERT_LATEST_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_force_job_matches_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, sql, ordered=ordered)


def test_wide_pivot_matches_long_form(spark, sf001):
    from blotter.operators.relational import pivot_counts

    pairs = jobs.merged_pairs(spark, sf001)
    wide = pivot_counts(pairs, "ForceType", "BasisForEncounter").collect()
    long = {(r[0], r[1]): r[2] for r in jobs.force_by_basis(spark, sf001).collect()}
    for row in wide:
        d = row.asDict()
        t = d.pop("ForceType")
        for basis, n in d.items():
            assert long[(t, None if basis == "null" else basis)] == n
