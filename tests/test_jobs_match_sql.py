"""Compare each job with its reference SQL on sample data, edge-case data and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundtrail.plans import sql
from fundtrail.plans.catalog import get_example_jobs
from fundtrail.scaling.lineage import working_tables
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.building import TINY_LIMITS
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name in get_example_jobs() if sql.has_statement(name)]
CASES = [
    *((name, "sample") for name in JOBS_WITH_SQL),
    *((name, tables) for tables in ("awkward", "empty") for name in get_example_jobs()),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Run the selected cases concurrently, since jobs on small tables spend most of their time waiting."""
    skew_session = spark.newSession()
    for key, value in TINY_LIMITS.items():
        skew_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (
            skew_session,
            write_tables(
                tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
            ),
        ),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
    }

    def check_job(name: str, tables: str) -> None:
        session, data_dir = inputs[tables]
        with working_tables(session):
            result_df = get_example_jobs()[name](session, data_dir)
            if sql.has_statement(name):
                assert_matches_sql(result_df, name, data_dir)
            else:
                assert bool(result_df.collect()) == (tables != "empty")

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(check_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job(comparisons, name, tables):
    comparisons[name, tables].result()
