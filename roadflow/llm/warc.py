"""Read and write web pages as sharded, byte-for-byte reproducible WARC archives.

Spark's range partitioning samples randomly, so shard boundaries come from a deterministic
hash-based sample instead. Pages are shuffled once, by shard. Revisits are detected on a narrow
metadata table, and the resulting references share that shuffle, each sorted just before its page.

Tasks write to temporary files and rename them. ``<folder>/manifest`` is published last and readers
only open the files it lists, so an interrupted job exposes no partial output and can be rerun. The
folder can be on any file system that PyArrow can access from the executors.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from roadflow.llm.corpus import (
    BATCH_BYTES,
    arrow_schema,
    limit_arrow_batch_size,
    shuffle_partitions,
    materialize,
)
from roadflow.llm.warc_files import (
    compressed_record,
    format_fields,
    labelled_digest,
    parse_fields,
    read_file,
    record_id,
    write_files,
)
from roadflow.operators.ordered import OrderedRows, with_range_index
from roadflow.sources import files, scratch

_SORT_KEYS = ("no_id", "id", "digest", "url_hash")

# The default shard size is the total size divided by this shard count, clamped to these limits.
_SHARDS = 256
_MIN_SHARD_BYTES = 1 << 20
_MAX_SHARD_BYTES = 4 << 30
_SAMPLES_PER_SHARD = 64
# Limits the number of shard boundaries collected to the driver.
_MAX_SHARDS = 200_000
_HEADER_BYTES = 500

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="

_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, payload binary, file string"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    max_file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 100,
    shard_bytes: int | None = None,
) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html), in ``page_id`` order.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page is a response and
    the rest, including duplicate rows, are revisits of it. Null ids sort last, and ties are broken
    by payload and URL hashes. Null html becomes an empty payload, and a null or empty URL becomes
    ``about:blank``. Other columns are ignored, and empty input produces an empty manifest.

    ``captured_at`` is the timestamp of all records; a naive datetime is treated as UTC. Each shard
    holds about ``shard_bytes`` of pages and rolls over to a new file at ``max_file_bytes`` of
    compressed records. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    manifest_path = f"{folder}/manifest"
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds an archive")
    limit_arrow_batch_size(spark)
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            stem = f"pages-{shard:06d}"
            records = _records(shard_rows, date)
            entries = list(write_files(folder, stem, records, max_file_bytes, date))
            yield pa.RecordBatch.from_pylist(entries, schema)

    with scratch.scope(spark):
        keyed_df = _with_sort_keys(pages)
        sizes_df = keyed_df.select(*_SORT_KEYS, "url", length("payload").alias("size"))
        metadata_df = materialize(sizes_df, "catalogue")
        references_df = _find_revisit_originals(metadata_df, min_revisit_bytes)
        combined_df = keyed_df.unionByName(references_df, allowMissingColumns=True)
        staging_path = files.make_staging_path(manifest_path)
        (
            with_range_index(
                combined_df,
                "shard",
                struct(*_SORT_KEYS),
                _sample_splitters(metadata_df, shard_bytes),
            )
            .repartitionById(shuffle_partitions(spark), "shard")
            .sortWithinPartitions(*_SORT_KEYS, col("original").isNull())
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
            .write.json(staging_path)
        )
    files.publish(spark, staging_path, manifest_path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file, with its page record count, size and SHA-256."""
    files.require_exists(spark, f"{folder}/manifest", "manifest of a finished archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{folder}/manifest")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page record. A corrupt or truncated file fails the job.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` is the ``page_id`` of the original response.
    """
    folder, schema = files.qualify_path(spark, folder), arrow_schema(_RECORD_SCHEMA)
    manifest_df = read_manifest(spark, folder).repartition(
        shuffle_partitions(spark), "file"
    )
    return manifest_df.mapInArrow(
        lambda batches: _read_record_batches(batches, folder, schema), _RECORD_SCHEMA
    )


def _with_sort_keys(pages: DataFrame) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit(""))
    return pages.select(
        col("page_id").isNull().alias("no_id"),
        coalesce(col("page_id").cast("long"), lit(0)).alias("id"),
        sha2(payload, 256).alias("digest"),
        xxhash64(url).alias("url_hash"),
        url.alias("url"),
        payload.alias("payload"),
    )


def _find_revisit_originals(metadata_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicated payload to ``original``, the first page with that payload."""
    originals_df = (
        metadata_df.where(col("size") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct(*_SORT_KEYS, "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where(col("pages") > 1)
        .drop("pages")
    )
    return metadata_df.select(*_SORT_KEYS).join(
        materialize(originals_df, "originals"), "digest"
    )


def _sample_splitters(metadata_df: DataFrame, shard_bytes: int | None) -> pa.Table:
    """Return the sort keys at which shards start, using a size-weighted, hash-based sample."""
    weight = col("size").cast("long") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(weight)).first()[0] or 0
    shard_bytes = shard_bytes or min(
        max(total_bytes // _SHARDS, _MIN_SHARD_BYTES), _MAX_SHARD_BYTES
    )
    shard_bytes = max(shard_bytes, total_bytes // _MAX_SHARDS)
    bytes_per_sample = shard_bytes // _SAMPLES_PER_SHARD + 1
    sample_df = (
        metadata_df.where(pmod(xxhash64(*_SORT_KEYS), bytes_per_sample) < weight)
        .groupBy(*_SORT_KEYS)
        .agg(F.sum(greatest(weight, lit(bytes_per_sample))).alias("bytes"))
    )
    ordered = OrderedRows.of(materialize(sample_df, "page-sample"), _SORT_KEYS)
    offsets_df = ordered.sum_before("before", col("bytes")).rows
    boundaries_df = offsets_df.where(
        col("before") % shard_bytes + col("bytes") >= shard_bytes
    )
    return (
        boundaries_df.select(*_SORT_KEYS)
        .toArrow()
        .sort_by([(name, "ascending") for name in _SORT_KEYS])
    )


def _page_fields(page: dict) -> tuple[int | None, str]:
    """Return a page's id and URL as header values, escaping the URL to prevent header injection."""
    return None if page["no_id"] else page["id"], quote(
        page["url"], _URL_SAFE_CHARACTERS
    ) or _DEFAULT_URL


def _records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    get_sort_key = itemgetter(*_SORT_KEYS)
    for key, group in groupby(rows, get_sort_key):
        original, duplicate_index = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            (page_id, url), payload = _page_fields(row), row["payload"]
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id(date, key, duplicate_index),
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": labelled_digest(payload),
                "Content-Type": "application/http;msgtype=response",
            }
            http_headers = {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            }
            if original and (duplicate_index or key != get_sort_key(original)):
                (original_id, original_url), payload = _page_fields(original), b""
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": record_id(date, get_sort_key(original), 0),
                    "WARC-Refers-To-Target-URI": original_url,
                    "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Page-ID": original_id,
                }
            yield compressed_record(
                fields, b"HTTP/1.1 200 OK\r\n" + format_fields(http_headers) + payload
            )
            duplicate_index += 1


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        rows, buffered_bytes, count = [], 0, 0
        for fields, block in read_file(folder, entry["file"], entry["sha256"]):
            if fields["WARC-Type"] != "warcinfo":
                rows.append(
                    {**_parse_page_record(fields, block), "file": entry["file"]}
                )
                buffered_bytes = buffered_bytes + len(block) + _HEADER_BYTES
                count = count + 1
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {count} of its {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_page_record(fields: dict[str, str], block: bytes) -> dict[str, object]:
    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    http_headers, _, payload = block.partition(b"\r\n\r\n")
    return {
        "page_id": get_int_field("WARC-Page-ID"),
        "payload_bytes": int(
            parse_fields(http_headers.splitlines()[1:])["Content-Length"]
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": fields["WARC-Type"],
        "refers_to": get_int_field("WARC-Refers-To-Page-ID"),
        "url": fields["WARC-Target-URI"],
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }
