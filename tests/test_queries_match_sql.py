"""Compare each named query with its reference SQL on sample, edge-case and empty archives."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from roompulse import scratch
from roompulse.plans.catalog import QUERIES, get_reference_sql
from tests.compare import assert_distributed, assert_matches_sql
from tests.odd_archive import make_edge_case_tables, write_archive

CASES = [
    (archive, name)
    for archive in ("sample", "odd", "empty")
    for name in QUERIES
    if get_reference_sql(name) or archive == "empty"
]


@pytest.fixture(scope="module")
def archives(spark, salting_spark, data, tmp_path_factory):
    return {
        "sample": (spark, str(data / "sf0.01")),
        "odd": (
            salting_spark,
            write_archive(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        ),
        "empty": (spark, write_archive(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def checked_intermediate_plans():
    original_write = scratch._write

    def check_plan_and_write(df, *args):
        assert_distributed(df)
        return original_write(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def results(request, archives, checked_intermediate_plans):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(archive, name):
        result_df = QUERIES[name](*archives[archive])
        assert_distributed(result_df)
        return result_df.dtypes, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["archive"], case["name"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("archive", "name"), CASES)
def test_query_matches_reference_sql(archives, results, archive, name):
    dtypes, rows = results[archive, name].result()
    if get_reference_sql(name):
        assert_matches_sql(dtypes, rows, archives[archive][1], get_reference_sql(name))
    else:
        assert rows == []
