"""Check that every deterministic query exactly matches its reference SQL run in DuckDB."""

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows, run_sql
from tests.crashes import crashes_before_writes_in, crashes_in, retry_on_crash
from tests.rows import DataFolder
from tideline.plans.catalog import discover_queries, load_reference_sql
from tideline.sources.datasets import DATASETS

QUERIES = discover_queries()
STATEMENTS = load_reference_sql()

# These jobs are complete once they commit, and a rerun counts as a new edit or refresh, so crashes
# are injected between staging and commit. Other jobs with a `root` can resume after any write.
ONE_OFF_JOBS = {
    "bronze_delete_by_offset",
    "bronze_gap_repair",
    "bronze_restore_version",
    "delete_propagation",
    "deleted_record_count",
    "expectation_split",
    "history_compaction",
    "history_merge_late_changes",
    "payload_contract_check",
    "profiles_merge_upsert",
    "quarantine_release",
    "sink_purge_deleted",
}

pytestmark = pytest.mark.parametrize("name", STATEMENTS)


def comparisons(
    request, data_dir: str, run_query: Callable[[str], DataFrame]
) -> Iterator[dict]:
    """Compare the selected queries concurrently, since a single query leaves most cores idle."""

    def compare(name: str) -> None:
        assert_same_rows(run_query(name).toArrow(), run_sql(STATEMENTS[name], data_dir))

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(8)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_samples(request, spark, data_root):
    data_dir = str(data_root / "sf0.01")
    yield from comparisons(
        request, data_dir, lambda name: QUERIES[name](spark, data_dir)
    )


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("empty"))
    for dataset in DATASETS:
        folder.add(dataset, [])
    yield from comparisons(
        request, folder.path, lambda name: QUERIES[name](spark, folder.path)
    )


@pytest.fixture(scope="module")
def under_strain(request, strained, awkward_dir, tmp_path_factory):
    resumable_dir = tmp_path_factory.mktemp("resuming")
    one_off_dir = tmp_path_factory.mktemp("one_off")

    def run_query(name: str) -> DataFrame:
        query = QUERIES[name]
        root = f"{one_off_dir if name in ONE_OFF_JOBS else resumable_dir}/{name}"
        if "root" not in inspect.signature(query).parameters:
            return query(strained, awkward_dir)
        result_df = retry_on_crash(query, strained, awkward_dir, root)
        assert any(
            path.startswith(f"{root}/")
            for path in post_write_crashes + pre_write_crashes
        )
        return result_df

    with crashes_in(resumable_dir) as post_write_crashes, crashes_before_writes_in(
        one_off_dir
    ) as pre_write_crashes:
        yield from comparisons(request, awkward_dir, run_query)


def test_matches_sql_on_sample_tables(on_samples, name):
    on_samples[name].result()


def test_matches_sql_on_empty_tables(on_nothing, name):
    on_nothing[name].result()


def test_matches_sql_on_edge_cases_with_batching_and_injected_crashes(
    under_strain, name
):
    under_strain[name].result()
