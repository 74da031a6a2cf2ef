import random
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, explode, get

from lineloom.learning import classifier
from lineloom.learning.habits import detect_anomalous_statements
from lineloom.learning.noise import classify_noise
from lineloom.learning.profiles import USAGE_COUNTS, cluster_usage_profiles
from lineloom.learning.recurrence import forecast_recurrence
from lineloom.learning.suggestions import suggest_sources
from lineloom.plans import models
from lineloom.plans.defaults import HOST
from lineloom.sources.tables import read_table
from tests.small_warehouse import BASE
from tests.support import (
    make_access_record,
    timestamp_at,
    collect_multiset,
    collect_dicts,
    make_entity,
    make_df,
    values,
)

TEST_SPLIT_START = datetime(2025, 2, 17, tzinfo=UTC)
CUTOFF = datetime(2025, 2, 24, tzinfo=UTC)


@pytest.fixture
def history(spark, larger_sample):
    return read_table(spark, larger_sample, "access_history")


def test_classifies_noise_without_leaking_test_labels(
    spark, larger_sample, history, store
):
    reviews_df = read_table(spark, larger_sample, "object_reviews")
    is_test = col("reviewed_at") >= TEST_SPLIT_START
    flipped_df = reviews_df.withColumn("is_noise", col("is_noise") != is_test)
    baseline_result = classify_noise(
        history, reviews_df, TEST_SPLIT_START, f"{store}/honest"
    )
    flipped_result = classify_noise(
        history, flipped_df, TEST_SPLIT_START, f"{store}/misled"
    )
    assert baseline_result.held_out_auc >= 0.8
    assert flipped_result.held_out_auc == pytest.approx(
        1 - baseline_result.held_out_auc
    )
    assert collect_multiset(baseline_result.rows) == collect_multiset(
        flipped_result.rows
    )


def test_latest_non_null_label_determines_split_with_empty_training_set(spark, store):
    history = make_df(
        spark,
        [make_access_record("judged", ""), make_access_record(None, "undecided")],
        "access_history",
    )
    reviews = [
        (1, "judged", True, timestamp_at(days=0)),
        (2, "judged", False, timestamp_at(days=1)),
        (3, "undecided", None, timestamp_at(days=0)),
        (4, "never accessed", True, timestamp_at(days=0)),
    ]
    result = classify_noise(
        history, make_df(spark, reviews, "object_reviews"), timestamp_at(days=1), store
    )
    expected = {
        ("judged", "test", 0.5),
        ("", "unlabelled", 0.5),
        ("undecided", "unlabelled", 0.5),
    }
    assert set(collect_multiset(result.rows)) == expected
    assert result.held_out_auc is None


def test_recurrence_forecast_uses_only_data_before_cutoff(history, store):
    forecast = forecast_recurrence(history, CUTOFF, f"{store}/all")
    pre_cutoff_df = history.filter(col("query_start_time") < CUTOFF)
    pre_cutoff_forecast = forecast_recurrence(pre_cutoff_df, CUTOFF, f"{store}/past")
    assert forecast.held_out_auc >= 0.85
    assert collect_multiset(forecast.rows.drop("recurred")) == collect_multiset(
        pre_cutoff_forecast.rows.drop("recurred")
    )


def test_forecast_window_includes_start_and_excludes_end(spark, store):
    runs = [
        ("at cutoff", 0),
        ("at cutoff", 14),
        ("too late", 13),
        ("too late", 21),
        ("new", 14),
    ]
    records = [
        make_access_record("A", target, f"q{day}", days=day) for target, day in runs * 2
    ]
    history = make_df(
        spark,
        [*records, make_access_record("A", "A"), make_access_record(None, "B")],
        "access_history",
    )
    forecast_df = forecast_recurrence(history, timestamp_at(days=14), store).rows
    actual = collect_multiset(
        forecast_df, "modified_object_name", "past_statements", "recurred"
    )
    assert actual == {("at cutoff", 1, True): 1, ("too late", 1, False): 1}
    assert all(
        0 <= probability <= 1 for probability in values(forecast_df, "probability")
    )


def test_clusters_are_compact_and_objects_are_assigned_to_nearest_centroid(history):
    rows = collect_dicts(cluster_usage_profiles(history))
    points = np.log1p([[row[name] for name in USAGE_COUNTS] for row in rows])
    labels, assignments = np.unique(
        [row["cluster_id"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(len(labels))]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments]
    assert set(labels) <= set(range(6))
    assert np.mean(assigned_sq_distances == sq_distances.min(axis=1)) >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_profile_neighbor_counts_ignore_nulls_duplicates_and_self_loops(spark):
    records = [make_access_record("A", "B", "q1"), make_access_record("A", "A", "q2")]
    records += [
        make_access_record(None, "B", "q3"),
        make_access_record("A", None, "q1"),
    ]
    clustered_df = cluster_usage_profiles(make_df(spark, records * 2, "access_history"))
    assert collect_multiset(clustered_df.drop("cluster_id")) == {
        ("A", 2, 1, 0, 1): 1,
        ("B", 0, 2, 1, 0): 1,
    }


def test_suggestions_recover_held_out_lineage(spark, larger_sample, history, store):
    catalog_df = read_table(spark, larger_sample, "catalog_entities")
    target, source = (get(side, 0)["qualified_name"] for side in ("outputs", "inputs"))
    in_warehouse = target.startswith(f"snowflake://{HOST}/")
    is_held_out = (in_warehouse & (crc32(target) % 4 == 0)).eqNullSafe(True)
    held_out_edges = set(
        collect_multiset(
            catalog_df.filter(is_held_out).select(target.alias("t"), source.alias("s"))
        )
    )
    dependencies_df = read_table(spark, larger_sample, "object_dependencies")

    result = suggest_sources(
        catalog_df.filter(~is_held_out), history, dependencies_df, HOST, store
    )
    suggested_edges = set(
        collect_multiset(result.rows, "target_qualified_name", "source_qualified_name")
    )
    counts_by_target = Counter(name for name, _ in suggested_edges)
    targets_with_lineage_df = catalog_df.filter(~is_held_out).select(
        explode("outputs.qualified_name")
    )
    assert result.held_out_auc >= 0.8
    assert len({name for name, _ in held_out_edges & suggested_edges}) >= 0.75 * len(
        {name for name, _ in held_out_edges}
    )
    assert max(counts_by_target.values()) == 3
    assert not any(
        name in counts_by_target
        for (name,) in collect_multiset(targets_with_lineage_df)
    )


def test_suggestions_include_same_name_and_rare_sources(spark, store):
    def make_table_entity(name):
        return make_entity(name, "snowflake_table", f"{BASE}/D/schemas/S/tables/{name}")

    same_name_entities = [
        make_entity(host, "sql_table", f"sql://{host}/s/orders") for host in ("a", "b")
    ]
    catalog = [*same_name_entities, *map(make_table_entity, ["ORDERS", "RARE", "FED"])]
    history = [make_access_record(f"D.X.T{index}", "D.S.FED") for index in range(99)]
    history.append(make_access_record("D.S.RARE", "D.S.FED"))
    tables = {
        "catalog_entities": catalog,
        "access_history": history,
        "object_dependencies": [],
    }
    input_dfs = [make_df(spark, rows, name) for name, rows in tables.items()]
    suggestions_df = suggest_sources(*input_dfs, HOST, store).rows
    orders_suggestions_df = suggestions_df.filter(
        col("target_qualified_name").endswith("ORDERS")
    )
    assert set(
        collect_multiset(orders_suggestions_df, "source_qualified_name", "evidence")
    ) == {
        ("sql://a/s/orders", "same_name"),
        ("sql://b/s/orders", "same_name"),
        (make_table_entity("RARE")["qualified_name"], "usual_in_schema"),
    }


def test_classifier_logs_non_convergence_at_max_iterations(
    spark, store, monkeypatch, caplog
):
    monkeypatch.setattr(classifier, "MAX_ITERATIONS", 1)
    train_df = spark.range(20).selectExpr("id > 12 AS label", "double(id) AS size")
    classifier.Classifier(store, ["size"]).train(train_df)
    assert "had not converged" in caplog.text


def test_flags_off_hours_exfiltration_but_not_routine_activity(spark):
    rng = random.Random(1)
    usual_sources = [f"PRD.SALES.T{index}" for index in range(4)]
    routine_records = [
        make_access_record(
            rng.choice(usual_sources),
            "PRD.MART.F",
            f"{user}{day}",
            user,
            days=day,
            hours=hour,
        )
        for day in range(60)
        for user, hour in [("ann", rng.choice([9, 10])), (None, 3)]
    ]
    # Synthetic data exfiltration scenario.
    exfiltration_records = [
        make_access_record("PRD.HR.PAY", "SANDBOX.X.COPY", f"leak{n}", days=30, hours=3)
        for n in range(50)
    ]
    benign_records = [
        make_access_record(
            "PRD.SALES.NEW", "PRD.MART.F", "one new table", days=40, hours=11
        ),
        make_access_record(
            "PRD.HR.PAY", "SANDBOX.X.COPY", "first day at work", "newcomer", hours=3
        ),
        make_access_record("PRD.LEGAL.CASES", None, "moves no data", days=20, hours=22),
    ]
    anomalies_df = detect_anomalous_statements(
        make_df(
            spark,
            routine_records + exfiltration_records * 2 + benign_records,
            "access_history",
        )
    )
    assert values(anomalies_df, "query_id") == sorted(
        row["query_id"] for row in exfiltration_records
    )
    assert set(
        collect_multiset(anomalies_df, "novel_traits", "source_object_name")
    ) == {("source_schema,source,target_database,target,hour", "PRD.HR.PAY")}


@pytest.mark.parametrize(
    "plan", [models.suggest_missing_lineage, models.noise_object_classifier]
)
def test_models_return_no_nulls_for_edge_case_input(spark, odd, plan):
    rows = collect_dicts(plan(spark, odd))
    assert rows
    assert all(None not in row.values() for row in rows)
