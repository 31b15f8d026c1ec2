"""WARC 1.1 record serialization and gzip file I/O within a single task."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

from pyarrow import NativeFile, fs

_VERSION = b"WARC/1.1\r\n"
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 31

_WARCINFO_BLOCK = b"software: roadflow\r\nformat: WARC File Format 1.1\r\n"


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id derived from ``key_parts``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def labelled_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize the non-null fields as header lines, followed by a blank line."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join([*lines, "\r\n"]).encode()


def parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name: value.strip() for name, _, value in parts}


def compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Add digest and length headers and gzip the record, with no gzip timestamp or filename."""
    derived_fields = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    record = b"".join(
        [_VERSION, format_fields({**fields, **derived_fields}), block, _END_OF_RECORD]
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


def write_files(
    folder: str, stem: str, records: Iterator[bytes], max_bytes: int, date: str
) -> Iterator[dict[str, object]]:
    """Write compressed records to numbered files and yield a manifest entry for each file.

    A file rolls over before it would exceed ``max_bytes``, but always holds at least one record.
    Each is written to a temporary path and renamed once complete. Writes are idempotent: every task
    attempt produces the same bytes, so it does not matter which attempt renames last.
    """
    filesystem, root = _file_system(folder)
    filesystem.create_dir(root)
    record, file_index = next(records, None), 0
    while record is not None:
        name = f"{stem}-{file_index:05d}.warc.gz"
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": record_id(name, labelled_digest(record)),
            "WARC-Date": date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = compressed_record(warcinfo_fields, _WARCINFO_BLOCK)
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while record is not None and (
                count == 0 or size + len(record) <= max_bytes
            ):
                stream.write(record)
                digest.update(record)
                size, count, record = size + len(record), count + 1, next(records, None)
        filesystem.move(temp_path, f"{root}/{name}")
        yield {
            "file": name,
            "records": count,
            "bytes": size,
            "sha256": digest.hexdigest(),
        }
        file_index += 1


class _HashingReader:
    """A stream wrapper that computes a running SHA-256 of the bytes read."""

    def __init__(self, stream: NativeFile) -> None:
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.digest.update(data)
        return data


def read_file(
    folder: str, name: str, sha256: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block, validating the block's digest.

    Block digests do not cover headers, so the whole file is verified against ``sha256`` at EOF.
    """
    filesystem, root = _file_system(folder)
    with filesystem.open_input_stream(f"{root}/{name}", compression=None) as raw_stream:
        hashing_reader = _HashingReader(raw_stream)
        stream = gzip.GzipFile(fileobj=hashing_reader, mode="rb")
        while version := stream.readline():
            fields = parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
            block = stream.read(int(fields.get("Content-Length", 0)))
            actual = (version, labelled_digest(block), stream.read(len(_END_OF_RECORD)))
            if actual != (_VERSION, fields.get("WARC-Block-Digest"), _END_OF_RECORD):
                raise ValueError(
                    f"{name} has a damaged record: {fields.get('WARC-Record-ID')}"
                )
            yield fields, block
    if hashing_reader.digest.hexdigest() != sha256:
        raise ValueError(f"{name} is not the file that the manifest lists")
