"""Every plan that has a SQL statement must agree with it.

On small tables a plan leaves most cores idle, so the selected cases are computed side by side and
each test waits for its own.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lineloom.plans import (
    catalog,
    edges,
    exports,
    graph,
    models,
    sql,
    steps,
    streams,
    sync,
    usage,
)
from tests.support import assert_matches_sql, find_plan_functions, write_tables

BATCH_MODULES = [edges, sync, exports, catalog, usage, graph]


def find_plans_with_sql(*modules):
    return [
        plan
        for plan in find_plan_functions(*modules)
        if sql.has_statement(plan.__name__)
    ]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def tables(request):
    return request.getfixturevalue(request.cls.tables_fixture)


@pytest.fixture(scope="class")
def comparisons(spark, tables, request):
    def compare(plan):
        assert_matches_sql(plan(spark, tables), tables, plan.__name__)

    selected = [item for item in request.session.items if item.cls is request.cls]
    plans = [item.callspec.params["plan"] for item in selected]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {plan: pool.submit(compare, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


def test_every_plan_is_documented():
    listing = (Path(__file__).parent.parent / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    for plan in find_plan_functions(*BATCH_MODULES, streams, models, steps):
        assert f"| `{plan.__name__}` |" in listing


def test_batches_hold_exactly_the_new_processes(spark, sample, odd, empty):
    for tables in (sample, odd, empty):
        delivered = exports.publish_process_batches(spark, tables)
        assert_matches_sql(delivered.drop("batch_id"), tables, "batched_processes")
