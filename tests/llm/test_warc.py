"""Test WARC archive round trips and corruption reporting. All corruption is synthetic."""

import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PySparkException

from civicmart.llm.tables import SCHEMAS
from civicmart.llm.warc import page_index, read_archives, write_archives
from civicmart.llm.warc_records import CorruptRecordError, parse_record, read_frames
from tests.llm.corpus import prose, with_conflicting_columns
from tests.samples import frame, collect_tuples

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nwarc-date: 2024-03-04T09:00:00Z\r\n"
    b"WARC-Target-URI: http://example.org/\r\nNote: folded\r\n\tline\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)
DICTIONARY = zstandard.train_dictionary(
    1024, [RECORD + prose(n).encode() for n in range(200)]
)
FRAME = zstandard.ZstdCompressor(dict_data=DICTIONARY, write_checksum=True).compress(
    RECORD
)

LARGE = "é" * 500
SMALL = "x" * 999
TIED = "t" * 2000
PAGES = [
    (1, "u", LARGE),
    (9, "u", LARGE),
    (None, "u", LARGE),
    (2, "u", SMALL),
    (3, "u", SMALL),
    *[(4, "u", TIED)] * 2,
]
PAGES += [
    (5, None, None),
    (6, "http://a/ b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    (7, "u", prose(7, 900_000)),
]
PAGES += [(n, f"http://example.org/{n}", prose(n)) for n in range(100, 400)]


def skippable_frame(variant, body):
    return struct.pack("<II", 0x184D2A50 + variant, len(body)) + body


def read_frame_contents(archive):
    return [
        content if isinstance(content, bytes) else None
        for _, content in read_frames(io.BytesIO(archive))
    ]


def test_parse_record_returns_fields_and_payload():
    fields, payload = parse_record(RECORD)
    assert (fields["note"], fields["warc-date"], payload) == (
        "folded line",
        "2024-03-04T09:00:00Z",
        b"hello",
    )


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"WARC-Record-ID", b"Other", "no warc-record-id"),
        (b"WARC-Target-URI", b"Other", "no warc-target-uri"),
        (b"Note:", b"Note", "colon"),
        (b"Length: 5", b"Length: 4", "content-length is 4"),
        (b"Length: 5", b"Length: five", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n", "blank lines"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length"),
        (b"hello", b"jello", "digest"),
    ],
)
def test_parse_record_rejects_corrupt_record(old, new, reason):
    with pytest.raises(CorruptRecordError, match=reason):
        parse_record(RECORD.replace(old, new))


def test_dictionary_can_be_uncompressed_compressed_or_absent():
    for body in (DICTIONARY.as_bytes(), zstandard.compress(DICTIONARY.as_bytes())):
        assert (
            read_frame_contents(
                skippable_frame(13, body)
                + FRAME
                + skippable_frame(2, b"ignored")
                + FRAME
            )
            == [RECORD] * 2
        )
    assert read_frame_contents(zstandard.compress(RECORD)) == [RECORD]
    assert read_frame_contents(FRAME) == [None]
    assert read_frame_contents(b"") == []


def test_corrupt_frame_does_not_affect_other_records():
    dict_frame = skippable_frame(13, DICTIONARY.as_bytes())
    corrupt_frame = FRAME[:-1] + bytes([FRAME[-1] ^ 1])
    noise = random.Random(0).randbytes(40_000)
    actual = read_frame_contents(
        dict_frame + FRAME + corrupt_frame + FRAME + noise + FRAME + FRAME[:-3]
    )
    assert actual == [RECORD, None, RECORD, None, RECORD, None]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    write_archives(
        with_conflicting_columns(frame(spark, SCHEMAS["pages"], PAGES).coalesce(2)),
        str(archive_dir),
    )
    return archive_dir


def test_archives_are_readable_by_standard_zstd_reader(folder):
    content = b""
    for path in folder.glob("*.warc.zst"):
        with path.open("rb") as archive:
            magic, size = struct.unpack("<II", archive.read(8))
            assert magic == 0x184D2A5D
            dictionary = zstandard.ZstdCompressionDict(
                zstandard.decompress(archive.read(size))
            )
            content += (
                zstandard.ZstdDecompressor(dictionary)
                .stream_reader(archive, read_across_frames=True)
                .read()
            )
    assert content.count(b"\r\nWARC-Record-ID: ") == len(PAGES)
    assert content.count(LARGE.encode()) == 1


@pytest.mark.parametrize("max_loaded_bytes", [0, 2**30], ids=["streamed", "loaded"])
def test_pages_round_trip(spark, folder, max_loaded_bytes):
    records_df = read_archives(spark, str(folder), max_loaded_bytes)
    payloads = {
        bytes(payload).decode()
        for (payload,) in collect_tuples(
            records_df.filter("record_type = 'response'"), "payload"
        )
    }
    assert payloads == {html or "" for _, _, html in PAGES}

    def build_index_row(page_id, _, html):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 9) if html == LARGE and page_id != 9 else ("response", None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    assert Counter(collect_tuples(page_index(records_df))) == Counter(
        build_index_row(*page) for page in PAGES
    )


def test_corrupt_record_yields_error_row_and_fails_page_index(spark, tmp_path):
    valid_frame = zstandard.compress(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame + zstandard.compress(RECORD.replace(b"Length: 5", b"Length: 6"))
    )
    records_df = read_archives(spark, str(tmp_path))
    assert collect_tuples(records_df, "offset", "url", "error") == [
        (0, "http://example.org/", None),
        (len(valid_frame), None, "content-length is 6, but the block has 5 bytes"),
    ]
    with pytest.raises(
        PySparkException, match=f"a.warc.zst is damaged at byte {len(valid_frame)}"
    ):
        page_index(records_df)
