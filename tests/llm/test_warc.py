import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from sinkready.llm import jobs
from sinkready.llm.warc import read_records, read_warc, write_warc
from tests.helpers import load, collect_tuples
from tests.llm.corpus import index_by_id, make_df

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def member(block, length=None, extra=""):
    length = len(block) if length is None else length
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\n{extra}Content-Length: {length}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_edge_case_pages_round_trip(spark, folder):
    # Synthetic inputs: a page that resembles a WARC record, and a URL that attempts header injection.
    pages = [
        (1, "http://a.example/é", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0😀"),
        (-2, "http://b.example/\r\nWARC-Type: warcinfo", "<p>"),
        (3, None, "0123456789abcdef" * 2**20),
    ]
    write_warc(make_df(spark, pages, PAGES_SCHEMA), folder)
    records = index_by_id(
        read_warc(spark, folder).filter(
            "error IS NOT NULL OR record_type != 'metadata'"
        ),
        "record_id",
    )
    assert {record_id: record["payload"] for record_id, record in records.items()} == {
        f"<urn:page:{page_id}>": html.encode() for page_id, _, html in pages
    }
    assert (
        records["<urn:page:-2>"]["url"]
        == "http://b.example/%0D%0AWARC-Type:%20warcinfo"
    )
    assert records["<urn:page:3>"]["url"] == "about:blank"
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(folder).glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Type: response\r\n") == 3


def test_duplicate_payloads_become_revisit_records_referencing_max_id(spark, tmp_path):
    large_html = "0123456789abcdef" * 2**20
    pages = [
        (1, "a", "same"),
        (7, "b", "same"),
        (3, "c", "same"),
        (4, None, None),
        (5, "", ""),
        (6, "d", large_html),
    ]
    make_df(spark, pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_tuples(jobs.warc_round_trip(spark, str(tmp_path))) == [
        (1, 4, sha1(b"same"), "revisit", 7),
        (3, 4, sha1(b"same"), "revisit", 7),
        (4, 0, sha1(b""), "revisit", 5),
        (5, 0, sha1(b""), "response", None),
        (6, len(large_html), sha1(large_html.encode()), "response", None),
        (7, 4, sha1(b"same"), "response", None),
    ]


def test_payloads_below_size_threshold_are_not_deduplicated(spark, folder):
    write_warc(
        make_df(
            spark,
            [(1, "a", "é"), (2, "b", "é"), (3, "c", "abc"), (4, "d", "abc")],
            PAGES_SCHEMA,
        ),
        folder,
        None,
        3,
    )
    assert collect_tuples(
        read_warc(spark, folder).filter("record_type = 'revisit'"), "record_id"
    ) == [("<urn:page:3>",)]


# These records are deliberately corrupted.
@pytest.mark.parametrize(
    "damaged, error",
    [
        (member(b"abc", length=2), "wrong Content-Length"),
        (member(b"abc", length=9), "wrong Content-Length"),
        (
            member(b"abc", extra=f"WARC-Block-Digest: sha1:{sha1(b'abd')}\r\n"),
            "wrong block digest",
        ),
        (
            member(b"abc", extra=f"WARC-Payload-Digest: sha256:{'0' * 64}\r\n"),
            "wrong payload digest",
        ),
        (member(b"abc")[:-8] + b"\1" * 8, "invalid gzip member"),
        (b"not gzip", "invalid gzip member"),
        (gzip.compress(b"not a record"), "no WARC header"),
        (member(b"a" * 2_000), "record too large"),
    ],
    ids=range(8),
)
def test_reader_recovers_after_corrupt_record(damaged, error):
    last = member(
        b"last",
        extra=f"WARC-Block-Digest:\r\n SHA-256:{hashlib.sha256(b'last').hexdigest()}\r\n",
    )
    records = list(
        read_records(
            memoryview(member(b"first") + damaged + last + last[:20]),
            max_record_bytes=1_000,
        )
    )
    outcomes = [record.get("error") or record["payload"] for record in records]
    assert outcomes == [b"first", error, b"last", "gzip member cut short"]


def test_job_returns_one_row_per_page(spark, data_dir):
    payloads = {
        row["page_id"]: (row["html"] or "").encode()
        for row in load(data_dir, "pages")[0]
    }
    actual = collect_tuples(
        jobs.warc_round_trip(spark, data_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert sorted(actual) == [
        (page_id, len(payload), sha1(payload))
        for page_id, payload in sorted(payloads.items())
    ]
