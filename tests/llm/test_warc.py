"""Round-trip tests for seekable WARC bundles, using synthetic pages and simulated corruption."""

from hashlib import sha1

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from arrears.llm import queries
from arrears.llm.seekable import SeekableReader
from arrears.llm.warc import (
    fetch_records,
    read_archive,
    read_index,
    resolve_revisits,
    write_archive,
)
from arrears.llm.warc_records import parse_records
from tests.llm.corpus import (
    sort_rows,
    random_text,
    read_sample_rows,
    values,
    with_conflicting_columns,
)
from tests.support import collect_records

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *[
        (n, f"https://site.example/{n}", f"<p>{random_text(n, 150)}</p>")
        for n in range(100, 200)
    ],
    *[(n, "https://copies.example/", "é" * 500) for n in (1, 5, 3, 3, 5, None)],
    *[(n, "https://small.example/", "x" * 999) for n in (6, 7)],
    (8, None, None),
    (9, "https://empty.example/", ""),
    (10, "https://nested.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"),
    (11, "https://long.example/", random_text(1, 200_000)),
]


def expected_report(pages):
    latest_id_by_html, rows = {}, []
    for page_id, _, html in sorted(page for page in pages if page[0] is not None):
        latest_id_by_html[html] = page_id
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = (
            len(payload) >= 1000
            and page_id is not None
            and page_id < latest_id_by_html[html]
        )
        type_and_reference = (
            ("revisit", latest_id_by_html[html]) if is_revisit else ("response", None)
        )
        rows.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference)
        )
    return sort_rows(rows)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    pages = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA))
    write_archive(
        pages,
        str(archive_dir),
        F.timestamp_seconds(F.lit(86_400)),
        frame_bytes=4000,
        bundle_bytes=8000,
    )
    return archive_dir


def test_payloads_round_trip_and_revisits_store_no_payload(spark, archive):
    archive_df = read_archive(spark, str(archive))
    revisits = collect_records(archive_df.filter("record_type = 'revisit'"))
    assert values(revisits, "page_id", "payload") == [(n, None) for n in (1, 3, 3)]
    expected = sort_rows(
        (page_id, url, (html or "").encode(), "1970-01-02T00:00:00Z")
        for page_id, url, html in PAGES
    )
    assert (
        values(
            collect_records(resolve_revisits(archive_df, "payload")),
            "page_id",
            "url",
            "payload",
            "date",
        )
        == expected
    )


def test_index_locates_each_record_within_its_frame(spark, archive):
    index = collect_records(read_index(spark, str(archive)))
    assert len(index) == len(PAGES) and max(row["frame"] for row in index) > 0 < max(
        row["offset"] for row in index
    )
    for row in index:
        with open(archive / "bundles" / row["bundle"], "rb") as stream:
            frame = SeekableReader(stream, row["bundle"]).frame(row["frame"])
        (record,) = parse_records(frame[row["offset"] :][: row["length"]])
        assert record.record_id == row["record_id"]

    requested_ids = [
        (row["record_id"],) for row in index if row["page_id"] in (10, 150)
    ] + [("urn:uuid:unknown",)]
    fetched_df = fetch_records(
        spark.createDataFrame(requested_ids, "record_id string"), str(archive)
    )
    assert values(collect_records(fetched_df), "page_id") == [(10,), (150,)]


def test_standard_zstd_decoder_reads_entire_bundle(archive):
    records = []
    for path in (archive / "bundles").iterdir():
        with zstandard.ZstdDecompressor().stream_reader(
            path.open("rb"), read_across_frames=True
        ) as stream:
            records += parse_records(stream.read())
    assert len(records) == len(PAGES)


def test_corruption_raises_and_intact_frames_remain_readable(spark, archive, tmp_path):
    bundle_name = read_index(spark, str(archive)).filter("frame = 1").first()["bundle"]
    content = (archive / "bundles" / bundle_name).read_bytes()
    corrupt_path = tmp_path / bundle_name
    corrupt_path.write_bytes(content[:50] + bytes(20) + content[70:])
    with corrupt_path.open("rb") as stream:
        reader = SeekableReader(stream, bundle_name)
        assert list(parse_records(reader.frame(1)))
        with pytest.raises(ValueError, match="frame 0"):
            reader.frame(0)
    corrupt_path.write_bytes(content[:-3])
    with corrupt_path.open("rb") as stream, pytest.raises(
        ValueError, match="seek table"
    ):
        SeekableReader(stream, bundle_name)


def test_archive_ignores_orphan_files_and_prevents_url_header_injection(
    spark, tmp_path
):
    pages = spark.createDataFrame(
        [(1, "https://a.example/é\r\nWARC-Type: revisit", "page")], SCHEMA
    )
    write_archive(pages, str(tmp_path))
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"half a frame")
    records = values(
        collect_records(read_archive(spark, str(tmp_path))), "record_type", "url"
    )
    assert records == [
        ("response", "https://a.example/%C3%A9%0D%0AWARC-Type:%20revisit")
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages, str(tmp_path))


@pytest.mark.parametrize("source", ["odd", "empty", "sample"])
def test_archived_pages_report_matches_reference(spark, data_dir, tmp_path, source):
    pages = {
        "odd": PAGES,
        "empty": [],
        "sample": read_sample_rows(data_dir, "pages", ["page_id", "url", "html"]),
    }[source]
    spark.createDataFrame(pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    report = collect_records(queries.archived_pages(spark, str(tmp_path)))
    assert sort_rows(tuple(row.values()) for row in report) == expected_report(pages)
