"""Compare each report that has a SQL equivalent with that query on intact, edge-case, corrupted and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from candlewick.plans.ingest import NoTradableSymbolsError
from candlewick.queries import sql
from tests.damage import write_corrupted_datasets, write_empty_datasets
from tests.reports import assert_report_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected comparisons, which run concurrently because each mostly waits on Spark."""
    intact_dir = data_root / "sf0.01"
    dataset_dirs = {
        "intact": intact_dir,
        "odd": data_root / "odd",
        "damaged": write_corrupted_datasets(
            intact_dir, tmp_path_factory.mktemp("damaged")
        ),
        "empty": write_empty_datasets(intact_dir, tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            assert_report_matches_sql, spark, dataset_dirs[case["tables"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("tables", ["intact", "odd", "damaged", "empty"])
def test_report_matches_reference_sql(comparisons, data_root, tables, name):
    if tables == "odd" and not (data_root / "odd").exists():
        pytest.skip("there is no dataset called odd")
    future = comparisons[tables, name]
    if tables == "empty" and name in ("candle_ingest_daily", "ingest_to_warehouse"):
        assert isinstance(future.exception(), NoTradableSymbolsError)
    else:
        assert future.result().num_rows > 0 or tables != "intact"
