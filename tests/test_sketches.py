import math
import random
from collections import Counter, defaultdict

import pytest

from lineloom.operators.sketches import MAX_TRACKED_SOURCES
from lineloom.plans import usage
from tests.support import make_access_record, timestamp_at, collect_dicts, write_tables


@pytest.fixture(scope="module")
def records():
    """Return two days of reads: a hot key, near-threshold keys and more rare keys than a sketch holds."""
    rng = random.Random(7)
    rows = []
    for index in range(9 * MAX_TRACKED_SOURCES):
        source = rng.choice(["hub", f"busy{rng.randrange(40)}", *[f"rare{index}"] * 3])
        row = make_access_record(
            source, None, f"q{index // 2}", f"u{rng.randrange(3000)}", days=index % 2
        )
        rows.append(
            row
            | {
                "loaded_at": timestamp_at(
                    days=index % 2, seconds=rng.expovariate(0.01) - 5
                )
            }
        )
    incomplete_rows = [
        make_access_record(None, "T"),
        make_access_record("x", None, user=None),
        make_access_record("y", None, "", ""),
    ]
    return [*rows, *rows[:100], *incomplete_rows]


@pytest.fixture(scope="module")
def tables(spark, records, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("busy"), access_history=records)


def group_records(records, key):
    groups = defaultdict(list)
    for row in records:
        groups[key(row)].append(row)
    return groups


def day_of(row):
    return row["query_start_time"].date()


def test_approx_distinct_counts_are_within_five_percent(spark, tables, records):
    reads_by_source = group_records(records, lambda row: row["source_object_name"])
    estimates = collect_dicts(usage.approx_object_audience(spark, tables))
    assert {row["source_object_name"] for row in estimates} == set(reads_by_source) - {
        None
    }
    for estimate in estimates:
        rows = reads_by_source[estimate["source_object_name"]]
        statements = {row["query_id"] for row in rows}
        users = {row["user_name"] for row in rows}
        assert estimate["active_days"] == len(set(map(day_of, rows)))
        assert estimate["statements"] == pytest.approx(len(statements), rel=0.05)
        assert estimate["user_count"] == pytest.approx(len(users - {None}), rel=0.05)


def test_reports_all_heavy_hitters_and_excludes_infrequent_sources(
    spark, tables, records
):
    estimates = collect_dicts(usage.approx_heavy_sources(spark, tables))
    estimates_by_day = group_records(estimates, lambda row: row["access_day"])
    for day, rows in group_records(records, day_of).items():
        counts = Counter(
            row["source_object_name"] for row in rows if row["source_object_name"]
        )
        total = counts.total()
        heavy_hitters = {
            name for name, count in counts.items() if count >= 0.005 * total
        }
        assert heavy_hitters <= {
            row["source_object_name"] for row in estimates_by_day[day]
        }
        for row in estimates_by_day[day]:
            assert row["day_records"] == total
            assert counts[row["source_object_name"]] >= 0.004 * total
            assert (
                abs(row["records"] - counts[row["source_object_name"]]) <= 0.001 * total
            )


def test_lag_quantiles_are_observed_values_within_rank_error_bound(
    spark, tables, records
):
    estimates = {
        row["access_day"]: row
        for row in collect_dicts(usage.approx_arrival_lag(spark, tables))
    }
    for day, rows in group_records(records, day_of).items():
        lags = sorted(
            (row["loaded_at"] - row["query_start_time"]).total_seconds() for row in rows
        )
        assert (estimates[day]["records"], estimates[day]["max_seconds"]) == (
            len(lags),
            lags[-1],
        )
        for percentile in (50, 95, 99):
            min_rank = math.floor((percentile / 100 - 0.002) * len(lags))
            max_rank = math.ceil((percentile / 100 + 0.002) * len(lags))
            assert (
                estimates[day][f"p{percentile}_seconds"]
                in lags[min_rank - 1 : max_rank]
            )
