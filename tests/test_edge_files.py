from collections import Counter

import pytest

from lineloom.errors import ValidationError
from lineloom.jobs.exports import EdgeFileLoader
from lineloom.schemas import EXPORT_COLUMNS
from lineloom.sources import edge_files
from lineloom.sources.edge_files import write_edge_files
from tests.support import Stop, timestamp_at, collect_multiset, make_df, spy_on

# Values that a CSV writer or reader is likely to mishandle.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded\t",
    "NULL",
    "\\N",
    '"',
    '""',
    '"quoted"',
    'a",b',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#note",
    "\0",
    "\ufeffÉ😀\u2028",
    "x" * 70_000,
]
HEADER = [name.upper() for name in EXPORT_COLUMNS]
VALID_ROW = dict(zip(HEADER, ["1", "2025-01-06T00:00:00Z", *"habcdefghij"]))


def write_csv(path, *rows, newline="\n"):
    path.parent.mkdir(exist_ok=True)
    lines = [rows[0].keys(), *(row.values() for row in rows)]
    path.write_bytes("".join(",".join(line) + newline for line in lines).encode())
    return str(path.parent)


def drop_field(row, name):
    return {key: value for key, value in row.items() if key != name}


def test_values_round_trip_and_load_is_idempotent(spark, tmp_path, store):
    rows = [
        (1, timestamp_at(microseconds=123456), *[text] * 11)
        for text in EDGE_CASE_STRINGS
    ] * 2
    input_dir = str(tmp_path / "delivery")
    write_edge_files(make_df(spark, rows, "edge_extracts"), input_dir)
    for _ in range(2):
        EdgeFileLoader(spark, store).load(input_dir)
    outcome = EdgeFileLoader(spark, store).outcome()
    assert collect_multiset(outcome, *EXPORT_COLUMNS) == Counter(rows)
    assert collect_multiset(outcome, "destination") == {
        ("edges",): len(rows) - 2,
        ("quarantine",): 2,
    }


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, store):
    write_csv(tmp_path / "in" / "plain file [1].csv", VALID_ROW)
    write_csv(
        tmp_path / "in" / "no_url.csv",
        drop_field(VALID_ROW, "STAGE_URL"),
        newline="\r\n",
    )
    reordered_row = {"NOTE": "x", **dict(reversed(VALID_ROW.items()))}
    input_dir = write_csv(tmp_path / "in" / "shuffled.csv", reordered_row)
    loader = EdgeFileLoader(spark, store)
    loader.load(input_dir)
    assert collect_multiset(loader.outcome()) == {
        (1, timestamp_at(), *"habcdefghij", "edges", None): 2,
        (1, timestamp_at(), *"habcdefgh", None, "j", "edges", None): 1,
    }


def test_header_missing_required_column_fails_entire_load(spark, tmp_path, store):
    write_csv(tmp_path / "in" / "good.csv", VALID_ROW)
    input_dir = write_csv(
        tmp_path / "in" / "bad.csv", drop_field(VALID_ROW, "REFERENCED_SCHEMA")
    )
    loader = EdgeFileLoader(spark, store)
    with pytest.raises(ValidationError, match="bad.csv lacks referenced_schema"):
        loader.load(input_dir)
    assert loader.outcome().isEmpty()


def test_malformed_rows_are_quarantined_with_raw_text(spark, tmp_path, store):
    rows = [
        VALID_ROW,
        VALID_ROW | {"EXTRACT_ID": "one"},
        VALID_ROW | {"DEPENDENCY_TYPE": "j,surplus"},
    ]
    loader = EdgeFileLoader(spark, store)
    loader.load(write_csv(tmp_path / "in" / "edges.csv", *rows))
    raw_records = {
        text.strip()
        for (text,) in collect_multiset(loader.quarantine.read(), "malformed_record")
    }
    assert raw_records == {",".join(row.values()) for row in rows[1:]}
    assert loader.edges.read().count() == 1


def test_load_recovers_from_crash_between_edge_and_quarantine_writes(
    spark, tmp_path, store, monkeypatch
):
    def simulate_crash(_):
        raise Stop

    input_dir = write_csv(
        tmp_path / "in" / "edges.csv", VALID_ROW, VALID_ROW | {"SNOWFLAKE_HOST": ""}
    )
    failing_loader = EdgeFileLoader(spark, store)
    monkeypatch.setattr(failing_loader.quarantine, "append", simulate_crash)
    with pytest.raises(Stop):
        failing_loader.load(input_dir)
    restarted_loader = EdgeFileLoader(spark, store)
    restarted_loader.load(input_dir)
    destination_counts = collect_multiset(
        restarted_loader.outcome(), "destination", "null_columns"
    )
    assert destination_counts == {
        ("edges", None): 1,
        ("quarantine", "snowflake_host"): 1,
    }


def test_incremental_load_reads_only_new_files(spark, tmp_path, store, monkeypatch):
    input_dir = write_csv(tmp_path / "in" / "old 100%.csv", VALID_ROW)
    loader = EdgeFileLoader(spark, store)
    loader.load(input_dir)
    write_csv(tmp_path / "in" / "new.csv", VALID_ROW)
    files_read = [
        spy_on(monkeypatch, edge_files, reader, lambda df, *_: df.inputFiles())
        for reader in ("_first_lines", "_read_layout")
    ]
    loader.load(input_dir)
    loader.load(input_dir)
    assert files_read == [[[(tmp_path / "in" / "new.csv").as_uri()]]] * 2
    assert loader.edges.read().count() == 2
