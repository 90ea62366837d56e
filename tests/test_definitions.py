"""Check that every job with an SQL definition matches it and uses scalable query plans."""

import json
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest

from recolake.definitions import load_definition, has_definition
from recolake.registry import get_all_jobs
from tests.support import assert_same_rows, connect_duckdb

JOBS = {name: job for name, job in get_all_jobs().items() if has_definition(name)}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_job_returns_its_definition"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, sample_dir).toArrow(), JOBS[name])
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_its_definition(name, results, sample_dir):
    expected = connect_duckdb(sample_dir).sql(load_definition(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def iter_plan_nodes(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from iter_plan_nodes(child)


def test_plans_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    results, event_log
):
    for future in results.values():
        future.result()
    forbidden_nodes = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    unpartitioned_window = re.compile(
        r"windowspecdefinition\((specified|[^,]* (ASC|DESC))"
    )
    with next(event_log.glob("local-*")).open() as events:
        for event in events:
            if "SparkListenerSQLExecutionStart" in event[:100] and event.endswith("\n"):
                for node in iter_plan_nodes(json.loads(event)["sparkPlanInfo"]):
                    assert node["nodeName"] not in forbidden_nodes, node["simpleString"]
                    assert not unpartitioned_window.search(node["simpleString"]), node[
                        "simpleString"
                    ]
