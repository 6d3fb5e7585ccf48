from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from linegauge.plans.catalog import discover_queries


@pytest.fixture(scope="package")
def running_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query on small tables leaves most cores idle."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = dict.fromkeys(
        params["result"] for params in test_params if "result" in params
    )
    queries = discover_queries()
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), queries[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries) -> pa.Table:
    """Return the result of the catalog query named by the test's indirect parameter."""
    return running_queries[request.param].result()
