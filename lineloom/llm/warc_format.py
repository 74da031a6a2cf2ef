"""Serialize and parse WARC 1.1 records (ISO 28500) and IIPC ``.warc.zst`` archives.

An archive starts with a skippable frame containing the dictionary. Each record follows as a
separate Zstandard frame, so it can be read using only its offset and the dictionary.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from string import punctuation
from urllib.parse import quote

import zstandard

# Skippable frames use this magic number with any final hex digit; D marks the dictionary frame.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER_FORMAT = "<II"
FRAME_HEADER_BYTES = struct.calcsize(FRAME_HEADER_FORMAT)
READ_CHUNK_BYTES = 16 * 1024

HEADER_TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"


class ArchiveError(ValueError):
    """Raised when an archive is truncated or corrupt."""


def build_skippable_frame(content: bytes = b"", magic: int = SKIPPABLE_MAGIC) -> bytes:
    return struct.pack(FRAME_HEADER_FORMAT, magic, len(content)) + content


def generate_record_id(*key_parts: object) -> str:
    """Generate a deterministic record id, so that task retries write the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters to make a URL header-safe."""
    return quote(url or PLACEHOLDER_URL, safe=punctuation)


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_to_hex(labelled_digest: str) -> str:
    return base64.b32decode(labelled_digest.partition(":")[2]).hex()


def build_http_header(content_length: int) -> bytes:
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    return _build_header("HTTP/1.1 200 OK", fields)


def build_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None fields and adding the block's digest and length."""
    block_fields = {
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    return b"".join(
        [_build_header("WARC/1.1", fields | block_fields), block, HEADER_TERMINATOR]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields and content block, verifying the block digest."""
    fields, body = parse_header(record)
    block = body[: int(fields["Content-Length"])]
    if compute_labelled_digest(block) != fields["WARC-Block-Digest"]:
        raise ArchiveError(
            f"the block of {fields['WARC-Record-ID']} does not match its digest"
        )
    return fields, block


def parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and the remaining bytes."""
    header, _, body = message.partition(HEADER_TERMINATOR)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name: value.strip() for name, _, value in lines}, body


def decompress_records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed bytes of each record in an archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset + FRAME_HEADER_BYTES <= len(archive):
        magic, size = struct.unpack_from(FRAME_HEADER_FORMAT, archive, offset)
        end = offset + FRAME_HEADER_BYTES + size
        if magic == DICTIONARY_MAGIC:
            dictionary = zstandard.ZstdCompressionDict(archive[end - size : end])
            decompressor = zstandard.ZstdDecompressor(dictionary)
        elif magic & ~0xF != SKIPPABLE_MAGIC:
            record, end = _decompress_frame(decompressor, archive, offset)
            yield offset, end - offset, record
        offset = end
    if offset != len(archive):
        raise ArchiveError("the archive is cut off")


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, archive: bytes, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    frame, parts = decompressor.decompressobj(), []
    while not frame.eof:
        chunk = archive[offset : offset + READ_CHUNK_BYTES]
        if not chunk:
            raise ArchiveError("the archive is cut off")
        parts.append(frame.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(frame.unused_data)


def _build_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + HEADER_TERMINATOR
