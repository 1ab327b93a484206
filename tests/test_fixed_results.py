"""Compare deterministic jobs with their reference SQL, on small inputs and through the large-data code paths."""

import re

import pytest

from rankcast.plans.registry import discover_jobs, load_reference_sql
from tests.helpers import large_data_conf, assert_same_rows, run_sql, settings

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if load_reference_sql(name)]
JOBS_WITH_HOT_KEY_PATHS = [
    "country_statistics",
    "impute_hotels_by_neighbours",
    "out_of_fold_hotel_rates",
]
FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.mark.parametrize("name", JOBS_WITH_HOT_KEY_PATHS)
def test_job_matches_reference_sql_with_hot_keys_and_broadcast_disabled(
    spark, awkward, name
):
    with settings(spark, large_data_conf(max_group_rows=40)):
        actual = JOBS[name](spark, awkward).toArrow()
    assert_same_rows(actual, run_sql(load_reference_sql(name), awkward))
