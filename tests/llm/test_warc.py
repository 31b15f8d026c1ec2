"""Tests for WARC archives: round trips, file format, deterministic output and atomic commits."""

import gzip
import hashlib
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from roadflow.llm.queries import warc_round_trip
from roadflow.llm.warc import read_manifest, read_warc, write_warc
from roadflow.sources import files
from roadflow.sources.tables import create_literal_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import prose, utf8

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9)
PAGES = [
    (i, f"https://example.org/{i}", f"<p>{prose(i % 70, 200)}</p>") for i in range(100)
]
SMALL_FILE_OPTIONS = {"max_file_bytes": 8_000, "shard_bytes": 40_000}


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id long, url string, html string")


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_revisits_and_edge_cases_round_trip(spark, tmp_path):
    # The header-injection URL and payload are synthetic test data.
    header_injection = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    expected = [
        (7, "http://a/7", "é" * 50, "revisit", -3),
        (-3, "http://a/3", "é" * 50, "response", None),
        (-3, "http://a/3", "é" * 50, "revisit", -3),
        (None, "http://a/0", "é" * 50, "revisit", -3),
        (8, "http://a/8", "y" * 99, "response", None),
        (9, "http://a/9", "y" * 99, "response", None),
        (9, None, None, "response", None),
        (None, "", "", "response", None),
        (10, "http://a/é b\r\nWARC-Type: revisit", header_injection, "response", None),
        (2**63 - 1, "http://a/long", prose("long", 90_000), "response", None),
    ]
    archive_dir = str(tmp_path / "a folder")
    write_warc(pages(spark, [row[:3] for row in expected]), archive_dir, CAPTURE_TIME)
    assert_rows(
        read_warc(spark, archive_dir).drop("url", "file"),
        [
            (
                page_id,
                len(data),
                hashlib.sha256(data).hexdigest(),
                warc_type,
                ref_id,
                None if ref_id else data,
            )
            for page_id, _, html, warc_type, ref_id in expected
            for data in [utf8(html)]
        ],
    )


def test_files_roll_over_in_id_order_and_match_manifest(spark, tmp_path):
    write_warc(
        pages(spark, PAGES[::-1]), str(tmp_path), CAPTURE_TIME, **SMALL_FILE_OPTIONS
    )
    archive = read_archive_bytes(tmp_path)
    assert len({name.split("-")[1] for name in archive}) > 3
    assert all(
        len(data) <= SMALL_FILE_OPTIONS["max_file_bytes"] for data in archive.values()
    )
    assert_rows(
        read_manifest(spark, str(tmp_path)).drop("records"),
        [
            (name, len(data), hashlib.sha256(data).hexdigest())
            for name, data in archive.items()
        ],
    )
    text = gzip.decompress(b"".join(archive.values())).decode()
    assert re.findall(r"\nWARC-Page-ID: (\d+)", text) == [
        str(page_id) for page_id in range(100)
    ]
    assert text.count("WARC-Type: warcinfo") == len(archive)
    record_ids = re.findall(r"WARC-Record-ID: (.*)\r", text)
    assert len(set(record_ids)) == len(record_ids)
    assert len(set(re.findall(r"WARC-Refers-To: (.*)\r", text)) & set(record_ids)) == 30


def test_output_bytes_are_deterministic(spark, tmp_path, setting):
    write_warc(
        pages(spark, PAGES), str(tmp_path / "one"), CAPTURE_TIME, **SMALL_FILE_OPTIONS
    )
    setting("spark.sql.shuffle.partitions", 3)
    colliding_cols_df = (
        pages(spark, PAGES[::-1])
        .selectExpr("*", "1 AS digest", "2 AS shard")
        .repartition(5)
    )
    write_warc(
        colliding_cols_df, str(tmp_path / "two"), CAPTURE_TIME, **SMALL_FILE_OPTIONS
    )
    assert read_archive_bytes(tmp_path / "one") == read_archive_bytes(tmp_path / "two")


def test_interrupted_write_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish", fail_publish)
        write_warc(
            pages(spark, PAGES), str(tmp_path), CAPTURE_TIME, **SMALL_FILE_OPTIONS
        )
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(pages(spark, PAGES), str(tmp_path), CAPTURE_TIME)
    assert read_warc(spark, str(tmp_path)).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, PAGES), str(tmp_path), CAPTURE_TIME)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ((b"<p>", b"<q>"), "damaged record"),
        ((b"Page-ID: 1", b"Page-ID: 7"), "the manifest lists"),
    ],
)
def test_detects_corrupt_block_or_header(spark, tmp_path, damage, complaint):
    write_warc(pages(spark, PAGES[:2]), str(tmp_path), CAPTURE_TIME)
    ((name, data),) = read_archive_bytes(tmp_path).items()
    # Simulate file corruption.
    (tmp_path / name).write_bytes(gzip.compress(gzip.decompress(data).replace(*damage)))
    with pytest.raises(PythonException, match=complaint):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path), CAPTURE_TIME)
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_on_sample_pages(spark, data_dir):
    sample = pq.read_table(f"{data_dir}/pages.parquet", columns=["page_id", "html"])
    first_seen, expected = {}, []
    for page_id, html in sorted(collect_rows(sample)):
        payload = utf8(html)
        first_id = (
            first_seen.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert_rows(warc_round_trip(spark, data_dir), expected)
