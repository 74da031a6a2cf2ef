import json
import uuid
from pathlib import Path

from lineloom.operators.processes import build_processes
from lineloom.sinks.batches import deliver_processes, read_batches
from tests.support import START, collect_dicts, make_df

SPECIAL_CHARS = 'a"b\\c\nÉ😀'


def make_processes(spark, count):
    rows = [
        (
            1,
            START,
            "h",
            "D",
            "S",
            SPECIAL_CHARS,
            "TABLE",
            "D",
            "S",
            f"T{index}",
            "VIEW",
            None,
            "BY_ID",
        )
        for index in range(count)
    ]
    return build_processes(make_df(spark, rows, "edge_extracts"), START)


def documents(folder):
    files = Path(folder).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def test_each_process_is_in_exactly_one_size_limited_batch(spark, store):
    assert deliver_processes(make_processes(spark, 1201), store) == 1201
    batches = documents(store)
    assert sorted(len(batch["entities"]) for batch in batches) == [201, 500, 500]
    assert (
        len({entity["guid"] for batch in batches for entity in batch["entities"]})
        == 1201
    )
    assert len({batch["batchId"] for batch in batches}) == 3


def test_batch_matches_wire_format_and_round_trips(spark, store):
    processes_df = make_processes(spark, 1)
    deliver_processes(processes_df, store)
    [[process]] = [batch["entities"] for batch in documents(store)]
    assert list(process) == [
        "guid",
        "typeName",
        "qualifiedName",
        "name",
        "inputs",
        "outputs",
    ]
    assert process["inputs"] == [
        {
            "guid": None,
            "typeName": "snowflake_table",
            "qualifiedName": f"snowflake://h/databases/D/schemas/S/tables/{SPECIAL_CHARS}",
            "name": SPECIAL_CHARS,
            "createTime": "2025-01-06T00:00:00.000000",
        }
    ]
    reloaded_df = read_batches(spark, store).drop("batch_id")
    assert collect_dicts(reloaded_df) == collect_dicts(
        processes_df.select(*reloaded_df.columns)
    )


def test_sender_receives_same_batches_regardless_of_partitioning(
    spark, store, tmp_path
):
    def send(body):
        (tmp_path / f"part-{uuid.uuid4().hex}").write_bytes(body.encode())

    deliver_processes(make_processes(spark, 100), store, batch_size=2)
    deliver_processes(make_processes(spark, 100).repartition(5), send, batch_size=2)
    assert sorted(documents(tmp_path), key=str) == sorted(documents(store), key=str)


def test_empty_input_writes_no_batches(spark, store):
    assert deliver_processes(make_processes(spark, 0), store) == 0
    assert not Path(store).exists()
