"""Check that each dataset with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.datasets import discover_datasets
from tallyhouse.definitions import list_defined_datasets, build_definition_sql
from tallyhouse.operators import sort_ranges
from tests.comparison import assert_tables_equal, run_sql

DATASETS_WITH_DEFINITIONS = {
    name: job
    for name, job in discover_datasets().items()
    if name in list_defined_datasets()
}


@pytest.fixture(scope="module", params=["sample_dir", "scrambled_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Compute the selected datasets in a thread pool, forcing sorts to span multiple ranges."""
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(sort_ranges, "MIN_RANGE_ROWS", 5)
        yield {
            n: pool.submit(
                lambda n: DATASETS_WITH_DEFINITIONS[n](spark, folder).toArrow(), n
            )
            for n in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DATASETS_WITH_DEFINITIONS)
def test_dataset_matches_sql_definition(results, folder, name):
    assert_tables_equal(
        results[name].result(), run_sql(folder, build_definition_sql(name))
    )
