"""The WARC record format (ISO 28500), and its framing in Zstandard archives (``.warc.zst``).

An archive may begin with a skippable frame containing a dictionary, optionally compressed. Each record
is then stored in a separate frame, and any other skippable frame is ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Four-byte magic numbers that identify content, dictionary and skippable frames.
_CONTENT_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGICS = tuple(
    struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)
)

EMPTY_FRAME = _SKIPPABLE_MAGICS[0] + struct.pack("<I", 0)

_REQUIRED_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 * 1024


class CorruptRecordError(ValueError):
    """Raised when a Zstandard frame or WARC record is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record's headers, length and digests, and return its fields (keyed by lowercase name) and payload."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptRecordError("no WARC version line")
    if not all(":" in line for line in lines):
        raise CorruptRecordError("a header line has no colon")
    fields = {
        name.lower(): value.strip()
        for name, value in (line.split(":", 1) for line in lines)
    }
    required = _REQUIRED_FIELDS + ("warc-target-uri",) * (
        fields.get("warc-type") in _TYPES_WITH_TARGET
    )
    if missing := [name for name in required if not fields.get(name)]:
        raise CorruptRecordError(f"no {missing[0]} field")

    block = body[: -len(_BLANK_LINE)]
    if not body.endswith(_BLANK_LINE):
        raise CorruptRecordError("no blank lines after the block")
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptRecordError(
            f"content-length is {fields['content-length']}, but the block has {len(block)} bytes"
        )
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def read_frames(archive: BinaryIO) -> Iterator[tuple[int, bytes | CorruptRecordError]]:
    """Yield each record frame's offset and content. On corruption, yield the error and resume at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while header := _read_at(archive, offset, 8):
        try:
            if len(header) == 8 and header.startswith(_SKIPPABLE_MAGICS):
                size = int.from_bytes(header[4:], "little")
                if len(body := archive.read(size)) < size:
                    raise CorruptRecordError(
                        "the archive ends within a skippable frame"
                    )
                if offset == 0 and header.startswith(_DICTIONARY_MAGIC):
                    decompressor = _build_decompressor(body)
                offset += len(header) + size
            else:
                content, end_offset = _read_frame(archive, offset, decompressor)
                yield offset, content
                offset = end_offset
        except (CorruptRecordError, zstandard.ZstdError) as error:
            yield offset, CorruptRecordError(str(error))
            offset = _find_next_frame(archive, offset + 1)


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("sha1", "sha256", "md5"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError(f"{field_name} does not match")


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(_CONTENT_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_frame(
    archive: BinaryIO, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    decoder, parts = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (chunk := _read_at(archive, offset, _READ_BYTES)):
            raise CorruptRecordError("the archive ends within a frame")
        parts.append(decoder.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(decoder.unused_data)


def _find_next_frame(archive: BinaryIO, offset: int) -> int:
    while len(chunk := _read_at(archive, offset, _READ_BYTES)) >= len(_CONTENT_MAGIC):
        if _CONTENT_MAGIC in chunk:
            return offset + chunk.index(_CONTENT_MAGIC)
        offset += len(chunk) - len(_CONTENT_MAGIC) + 1
    return offset + len(chunk)


def _read_at(archive: BinaryIO, offset: int, size: int) -> bytes:
    archive.seek(offset)
    return archive.read(size)
