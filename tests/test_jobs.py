"""Compare each job that has an exact result with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.job_statements import EXPECTED_SQL_BY_JOB
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def inputs(spark, large, data_root, tmp_path_factory):
    """Map each dataset name to its Spark session and data directory."""
    return {
        "ordinary": (spark, f"{data_root}/sf0.001"),
        "odd": (
            large,
            write_tables(
                spark, str(tmp_path_factory.mktemp("odd")), generate_edge_case_tables()
            ),
        ),
        "empty": (
            spark,
            write_tables(spark, str(tmp_path_factory.mktemp("empty")), {}),
        ),
    }


@pytest.fixture(scope="module")
def comparisons(request, inputs):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(job, dataset):
        session, data_dir = inputs[dataset]
        assert_matches_sql(job(session, data_dir), EXPECTED_SQL_BY_JOB[job], data_dir)

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        cases = [
            (item.callspec.params["job"], item.callspec.params["tables"])
            for item in selected_tests
        ]
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
