"""Compare each query that has an exact result against its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from fundspark import queries
from fundspark.queries import sql
from tests.support import CODEGEN_CONF, assert_same_table, configured, run_sql

QUERIES = queries.get_query_registry()
QUERIES_WITH_SQL = [
    name for name in QUERIES if resources.files(sql).joinpath(f"{name}.sql").is_file()
]

CONF_BY_FIXTURE = {"awkward_folder": {}, "sample_folder": CODEGEN_CONF}


def compare(spark, name, folder):
    expected = run_sql(folder, sql.load_statement(name))
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, folder), expected)


@pytest.fixture(scope="module", params=CONF_BY_FIXTURE)
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    folder = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    query_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    with configured(spark, CONF_BY_FIXTURE[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        yield {name: pool.submit(compare, spark, name, folder) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
