"""Tests for the classified-read audit on an access log skewed by a hot key."""

import pytest

from lineloom.operators import classified
from lineloom.scaling import joins
from tests.support import (
    make_access_record,
    timestamp_at,
    collect_multiset,
    make_df,
    get_physical_plan,
    count_rows_per_task,
    spy_on,
)

READ_COUNT = 4000


@pytest.fixture
def history(spark):
    hot_reads = [
        make_access_record(name, None, f"q{n}")
        for name in ('"HOT"', "OPEN", None)
        for n in range(READ_COUNT)
    ]
    rare_reads = [
        make_access_record("RARE", None, "q0", hours=1),
        *[make_access_record("RARE", None, user=None)] * 2,
    ]
    return make_df(spark, hot_reads + rare_reads, "access_history")


@pytest.fixture
def tags(spark):
    rows = [
        ("HOT", "PERSONAL", False),
        ("HOT", "LICENSED", True),
        ("RARE", "PERSONAL", True),
    ]
    return make_df(
        spark, rows, "object_name string, classification string, inherited boolean"
    )


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_tag_lookup_avoids_sort_merge_join(history, tags):
    audit = classified.summarize_classified_reads(history, tags)
    assert "SortMergeJoin" not in get_physical_plan(audit)
    assert collect_multiset(audit) == {
        ("ann", "PERSONAL", 2, 1, READ_COUNT, timestamp_at(hours=1)): 1,
        ("ann", "LICENSED", 1, 1, READ_COUNT, timestamp_at()): 1,
        (None, "PERSONAL", 1, 1, 1, timestamp_at()): 1,
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_reads_are_distributed_across_tasks(history, tags, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 400)
    rows_per_task = spy_on(
        monkeypatch, classified, "balanced_join", lambda df, *_: count_rows_per_task(df)
    )
    classified.summarize_classified_reads(history, tags)
    assert sum(rows_per_task[0]) == 2 * READ_COUNT + 3
    assert max(rows_per_task[0]) <= 2 * 400
