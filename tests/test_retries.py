"""Tests for Spark task retries after a mid-task failure, such as executor loss."""

import json
import uuid
from collections import Counter

from pyspark import TaskContext
from pyspark.sql.functions import udf

from lineloom.operators.processes import build_processes
from lineloom.plans.exports import valid_exported_edges
from lineloom.scratch import materialize_and_count
from lineloom.sinks.batches import deliver_processes
from lineloom.sinks.tables import SnapshotTable
from tests.support import values


def test_retried_write_does_not_duplicate_or_miscount_rows(spark, store):
    @udf("long")
    def fail_on_first_attempt(row_id):
        if row_id % 1000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return row_id

    df = spark.range(3000, numPartitions=3).select(
        fail_on_first_attempt("id").alias("id")
    )
    table = SnapshotTable(spark, store, "id long")
    assert table.append(df).count == materialize_and_count(df)[1] == 3000
    assert values(table.read(), "id") == list(range(3000))


def test_retried_delivery_resends_identical_batches(spark, odd, tmp_path):
    def send(body):
        (tmp_path / uuid.uuid4().hex).write_bytes(body.encode())
        if TaskContext.get().attemptNumber() == 0:
            raise TimeoutError("sent, but not acknowledged")

    processes_df = build_processes(valid_exported_edges(spark, odd))
    sent_count = deliver_processes(processes_df, send, batch_size=3)
    body_counts = Counter(file.read_bytes() for file in tmp_path.iterdir())
    guids = [
        entity["guid"]
        for body in body_counts
        for entity in json.loads(body)["entities"]
    ]
    assert max(body_counts.values()) == 2
    assert sorted(guids) == values(processes_df, "guid")
    assert len(guids) == sent_count
