"""Tests for WARC reading, writing and fixity audits, using synthetic pages and injected corruption."""

import base64
import gzip
import hashlib
import io
import random
import re
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from siltline.llm import warc
from siltline.llm.fixity import MerkleTrees, audit_replicas
from tests.comparing import assert_rows, create_df, collect_rows
from tests.llm.helpers import random_text, with_conflicting_columns

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
PAGE_COLUMNS = "page_id bigint, url string, html string"


def make_gzip_member(page_id, text=None):
    html = text or random_text(random.Random(page_id), 60)
    return gzip.compress(
        warc.format_record(str(page_id), f"https://example.com/{page_id}", html, NOON),
        0,
        mtime=0,
    )


MEMBERS = [make_gzip_member(page_id) for page_id in range(40)]
OFFSETS = [0, *accumulate(map(len, MEMBERS))]
VALID_ARCHIVE = b"".join(MEMBERS)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


@pytest.fixture
def replicas(tmp_path):
    def write_replicas(suffix=warc.SUFFIX, **files_by_replica):
        for replica, files in files_by_replica.items():
            (tmp_path / replica / "a b").mkdir(parents=True)
            for name, data in files.items():
                (tmp_path / replica / f"{name}{suffix}").write_bytes(data)
        return {replica: str(tmp_path / replica) for replica in files_by_replica}

    return write_replicas


def test_edge_case_pages_round_trip_through_standard_gzip(spark, tmp_path):
    long_html = random_text(random.Random(1), 400_000)
    rows = [
        (1, "https://example.com/é\r\nx", "é\r\n\r\nWARC/1.1"),
        (None, None, None),
        (2, "u", long_html),
    ]
    rows += [(3, "u", "")] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, PAGE_COLUMNS, rows), "file records"
    ).coalesce(1)
    folder = tmp_path / "archive"
    assert_rows(
        warc.write_warc(pages_df, str(folder), NOON, file_bytes=1000),
        [(3,), (2,)],
        "records",
    )

    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in sorted(folder.iterdir())
    )
    blocks = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        blocks.append(remaining[:length].decode())
        remaining = remaining[length + 4 :]
    assert sorted(blocks) == sorted(html or "" for *_, html in rows)
    assert_rows(
        warc.read_segments(spark, {"only": str(folder)}, split_bytes=100_000),
        [(True,)] * 5,
        "readable",
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(folder), NOON)


@pytest.mark.parametrize("split_bytes", [97, 1000, OFFSETS[3], 10**6])
def test_splits_cover_every_byte_once(split_bytes):
    data = (
        b"junk" + flip_bit(flip_bit(VALID_ARCHIVE, OFFSETS[2]), OFFSETS[7] + 300)[:-20]
    )
    splits = [
        warc.scan(io.BytesIO(data), start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    ]
    segments = [segment for split in splits for segment in split]
    assert [0, *accumulate(s.length for s in segments)] == [
        *(s.offset for s in segments),
        len(data),
    ]
    assert [s.offset for s in segments if not s.readable] == [
        0,
        *(4 + OFFSETS[n] for n in (2, 7, 39)),
    ]


def test_audit_locates_each_type_of_corruption(spark, replicas):
    tampered_member = make_gzip_member(11, random_text(random.Random(11), 60).upper())
    corrupted = {
        "same": VALID_ARCHIVE,
        "a b/flipped": flip_bit(VALID_ARCHIVE, OFFSETS[20] + 200),
        "cut": VALID_ARCHIVE[: OFFSETS[39]],
        "forged": b"".join([*MEMBERS[:11], tampered_member, *MEMBERS[12:]]),
        "shortened": b"".join([*MEMBERS[:38], MEMBERS[39]]),
    }
    intact = dict.fromkeys([*corrupted, "gone"], VALID_ARCHIVE)
    findings_df = audit_replicas(
        spark,
        replicas(bad=corrupted, one=intact, two=intact),
        range_bytes=4096,
        fan_out=4,
    )

    def make_finding(page_id, file, status, shift=0):
        uri = None if status == "corrupt" else f"https://example.com/{page_id}"
        return (
            f"{file}.warc.gz",
            "bad",
            status,
            OFFSETS[page_id] - shift,
            len(MEMBERS[page_id]),
            uri,
            uri and "one",
        )

    expected = [
        make_finding(20, "a b/flipped", "corrupt"),
        make_finding(20, "a b/flipped", "lost"),
        make_finding(39, "cut", "lost"),
    ]
    expected += [
        make_finding(11, "forged", "altered"),
        make_finding(38, "shortened", "lost"),
    ]
    expected += [make_finding(39, "shortened", "moved", len(MEMBERS[38]))]
    assert_rows(findings_df.dropna(subset="offset").drop("record_id", "root"), expected)
    status_counts_df = (
        findings_df.where("offset IS NULL AND replica = 'bad'")
        .groupBy("status")
        .count()
    )
    assert_rows(status_counts_df, [("agrees", 1), ("differs", 4), ("absent", 1)])


def test_traverses_only_mismatched_merkle_branch(spark, replicas):
    folders = replicas(
        one={"f": VALID_ARCHIVE, "g": VALID_ARCHIVE},
        two={"f": flip_bit(VALID_ARCHIVE, OFFSETS[20] + 200), "g": VALID_ARCHIVE},
    )
    trees = MerkleTrees.build(
        warc.read_segments(spark, folders).cache(), 2048, 8, store=lambda df: df
    )
    leaf_offsets = [
        (offset,) for offset in OFFSETS if offset // 2048 == OFFSETS[20] // 2048
    ]
    assert len(trees.levels) == 4
    assert_rows(trees.suspect_segments(), leaf_offsets * 2, "offset")


def test_merkle_root_is_independent_of_other_audited_files(spark, replicas):
    def get_small_root(**files_by_replica):
        findings_df = audit_replicas(
            spark, replicas(**files_by_replica), range_bytes=1024, fan_out=4
        )
        return dict(collect_rows(findings_df, "file", "root"))["small.warc.gz"]

    small = b"".join(MEMBERS[:3])
    assert get_small_root(alone={"small": small}) == get_small_root(
        together={"small": small, "large": VALID_ARCHIVE}
    )


def test_audit_locates_corruption_in_uncompressed_files(spark, replicas):
    records = [gzip.decompress(member) for member in MEMBERS[:10]]
    records[2] = warc.format_record(
        "quoting", "https://example.com/a.warc", b"".join(records[5:]).decode(), NOON
    )
    intact = b"".join(records)
    offset = len(b"".join(records[:4]))
    length = len(records[4])
    folders = replicas(
        warc.PLAIN_SUFFIX,
        bad={"f": flip_bit(intact, offset + length - 20)},
        good={"f": intact},
    )

    segments_df = warc.read_segments(spark, {"good": folders["good"]}, split_bytes=500)
    assert_rows(
        segments_df, [(len(record), True) for record in records], "length", "readable"
    )
    findings_df = audit_replicas(spark, folders).dropna(subset="offset")
    expected = [
        ("bad", "corrupt", offset, length, None),
        ("bad", "lost", offset, length, "good"),
    ]
    assert_rows(
        findings_df, expected, "replica", "status", "offset", "length", "good_replica"
    )


@pytest.mark.parametrize(
    ("headers", "readable"),
    [
        (b"Content-Length: 4", True),
        (
            b"content-length: 4\r\nWARC-Block-Digest: sha1:"
            + base64.b32encode(hashlib.sha1(b"page").digest()),
            True,
        ),
        (
            b"Content-Length: 4\r\nWARC-Block-Digest: sha1:"
            + base64.b32encode(hashlib.sha1(b"cage").digest()),
            False,
        ),
        (b"Content-Length: 4\r\nWARC-Block-Digest: unheard-of:00", True),
        (b"Content-Length: 3", False),
        (b"Content-Length: 999999999999999", False),
        (b"Content-Length: -4", False),
        (b"WARC-Type: resource", False),
    ],
)
def test_validates_uncompressed_record_against_headers(headers, readable):
    data = b"WARC/1.0\r\n" + headers + b"\r\n\r\npage\r\n\r\n"
    segments = warc.scan(io.BytesIO(data), 0, len(data), compressed=False)
    assert list(segments) == [
        warc.Segment(0, len(data), hashlib.sha256(data).digest(), readable)
    ]


def test_empty_input_produces_no_files_or_findings(spark, replicas):
    folders = replicas(one={}, two={})
    assert_rows(
        warc.write_warc(
            create_df(spark, PAGE_COLUMNS, []), f"{folders['one']}/new", NOON
        ),
        [],
    )
    assert_rows(audit_replicas(spark, folders), [])
