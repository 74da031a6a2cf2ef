import io
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard

from lineloom.llm import plans
from lineloom.llm.warc import (
    ArchiveSettings,
    read_archives,
    resolve_revisits,
    write_archives,
)
from lineloom.llm.warc_format import ArchiveError, decompress_records
from tests.llm.texts import (
    PAGES_SCHEMA,
    assert_matches_reference_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import START, collect_multiset, collect_dicts, make_df

LAYOUT = f"<html><nav>{generate_text(150, 'menu')}</nav><p>{{}}</p></html>"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (n, f"https://a.example/{n}", LAYOUT.format(generate_text(30, n)))
        for n in range(400)
    ]
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    settings = ArchiveSettings(archive_bytes=50_000, dictionary_bytes=8000)
    write_archives(
        make_df(spark, rows, PAGES_SCHEMA).coalesce(1),
        str(archive_dir),
        START,
        settings,
    )
    return archive_dir


def read_zstd_dictionary(archive: bytes) -> zstandard.ZstdCompressionDict:
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(archive[8 : 8 + size])


def test_standard_zstd_decoder_reads_archives_with_embedded_dictionary(folder):
    streams = []
    for file in folder.glob("*.warc.zst"):
        decompressor = zstandard.ZstdDecompressor(
            read_zstd_dictionary(file.read_bytes())
        )
        reader = decompressor.stream_reader(
            io.BytesIO(file.read_bytes()), read_across_frames=True
        )
        streams.append(reader.readall())
    assert len(streams) > 1
    assert all(
        stream.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for stream in streams
    )
    assert (
        b"".join(streams).count(b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n") == 400
    )


def test_records_support_random_access_and_compress_better_with_dictionary(
    spark, folder
):
    for row in collect_dicts(read_archives(spark, str(folder)))[::40]:
        archive = (folder / Path(row["archive"]).name).read_bytes()
        compressed = archive[row["archive_offset"] :][: row["stored_bytes"]]
        record = zstandard.ZstdDecompressor(read_zstd_dictionary(archive)).decompress(
            compressed
        )
        assert record.endswith(
            LAYOUT.format(generate_text(30, row["page_id"])).encode() + b"\r\n\r\n"
        )
        assert b"WARC-Date: 2025-01-06T00:00:00Z\r\n" in record
        assert len(compressed) < len(zstandard.compress(record, 6)) / 2


@pytest.mark.parametrize("lost", [3, 50])
def test_truncated_archive_raises_error(folder, lost):
    with pytest.raises(ArchiveError):
        list(decompress_records(next(folder.glob("*.warc.zst")).read_bytes()[:-lost]))


def test_dirty_pages_round_trip(spark, store):
    large_html = "\r\n\r\nWARC/1.1\r\n" + generate_text(200_000, "large")
    # The first URL is a synthetic header injection attempt.
    rows = [(1, "x:\r\nWARC-Type: é", None), *[(2, "u", large_html)] * 3]
    rows += [(1, None, large_html), (None, "v", "")]
    write_archives(with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)), store)
    records_df = resolve_revisits(read_archives(spark, store), "payload")
    assert collect_multiset(
        records_df, "page_id", "url", "payload", "record_type", "refers_to"
    ) == Counter(
        {
            (1, "x:%0D%0AWARC-Type:%20%C3%A9", b"", "response", None): 1,
            (2, "u", large_html.encode(), "response", None): 1,
            (2, "u", large_html.encode(), "revisit", 2): 2,
            (1, None, large_html.encode(), "revisit", 2): 1,
            (None, "v", b"", "response", None): 1,
        }
    )


def test_archived_pages_matches_reference_sql(spark, sample, odd_corpus):
    for tables_dir in (sample, odd_corpus):
        assert_matches_reference_sql(
            plans.archived_pages(spark, tables_dir), tables_dir, "archived_pages"
        )
