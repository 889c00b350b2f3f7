"""Read and write sharded WARC archives with byte-for-byte reproducible output.

Pages are range-partitioned by URL into shards of similar size, each written by one task. Every
record is a separate gzip member. Files are written under a temporary name and renamed when
complete; the final name includes a content hash, so task retries are idempotent. The manifest is
committed last, and readers open only the files it lists.

Tasks access the archive directory through ``pyarrow.fs``: a shared mount, HDFS or an object store.
"""

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.llm.batches import SLICE_BYTES, slice_batches
from fleetgauge.llm.warc_records import Capture, format_record, parse_records
from fleetgauge.plans.evaluation import evaluate_once
from fleetgauge.plans.ordering import Buckets
from fleetgauge.plans.skew import join_group_facts
from fleetgauge.plans.workspace import store_and_measure
from fleetgauge.sources import files

COMPRESSION_LEVEL = 4

# Approximate size of a record, excluding its payload.
_HEADER_BYTES = 512
_SORT_KEYS = ["url", "page_id", "content_hash"]
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    file_bytes: int = 2**21,
    shard_bytes: int = 2**25,
    min_revisit_bytes: int = 0,
    captured_at: datetime = _EPOCH,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html`` at ``path`` and return the manifest.

    Each shard holds about ``shard_bytes`` uncompressed, or more if needed to stay within 65,536
    shards. Files roll over before exceeding ``file_bytes``; records are never split.
    ``file_bytes`` is measured after compression, and no file spans two shards. With the defaults,
    a shard of web pages produces several files; increase both sizes to get larger files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ``page_id`` is stored and the rest become revisit records. Ties are broken by URL, and null ids
    sort last.

    Every row produces a record, so duplicate rows also become revisits. Null html is written as an
    empty payload, a null or empty URL as ``about:blank``, and URL whitespace is percent-encoded.
    Raises ``FileExistsError`` if ``path`` already contains a committed archive.
    """
    spark = pages.sparkSession
    archive_dir = files.qualify_path(pages.sparkSession, path)
    if files.exists(spark, _manifest_path(archive_dir)):
        raise FileExistsError(f"{path} holds an archive already.")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        nullif(col("url").cast("string"), lit("")).alias("url"),
        col("page_id").cast("bigint"),
        payload.alias("payload"),
        evaluate_once(unhex(sha2(payload, 256))).alias("content_hash"),
    )
    record_bytes = col("length") + _HEADER_BYTES
    index, metrics = store_and_measure(
        records.select(
            *_SORT_KEYS, octet_length("payload").cast("bigint").alias("length")
        ),
        "captures",
        volume=F.sum(record_bytes),
    )
    total_bytes = metrics["volume"] or 1
    shards = Buckets(
        index, _SORT_KEYS, -(-total_bytes // shard_bytes), record_bytes / total_bytes
    )
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            for file_number, members in groupby(
                _assign_file_numbers(
                    _compress_records(shard_rows, warc_date), file_bytes
                ),
                itemgetter(0),
            ):
                entry = _write_file(
                    archive_dir, f"part-{shard:05d}-{file_number:05d}", members
                )
                yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)

    # Reference rows naming the original sort just before their page, so payloads are shuffled once.
    records_with_refs = records.unionByName(
        _find_revisit_originals(index, min_revisit_bytes), allowMissingColumns=True
    )
    temp_path = f"{archive_dir}/_draft-manifest-{uuid.uuid4().hex}"
    (
        shards.assign(records_with_refs)
        .select(shards.number.alias("shard"), *records_with_refs.columns)
        .repartitionById(shards.count, "shard")
        .sortWithinPartitions("shard", *_SORT_KEYS, isnotnull("payload"))
        .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        .write.json(temp_path)
    )
    files.rename(spark, temp_path, _manifest_path(archive_dir))
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``records``, ``bytes``, ``sha256``, ``first_url`` and ``last_url`` for each ``file``."""
    return spark.read.json(
        _manifest_path(path), from_arrow_schema(_MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read one row per record from ``path``, validated against its digests and the manifest.

    The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload`` (null for a
    revisit; validated but omitted if ``payloads`` is false), the ``payload_bytes`` and base32 SHA-1
    ``payload_digest`` of the full payload, ``refers_to`` and ``refers_to_record`` (a revisit's
    original page and record) and ``file``. Files are streamed regardless of size.
    """
    archive_dir = files.qualify_path(spark, path)
    schema = (
        _PAGES_SCHEMA
        if payloads
        else _PAGES_SCHEMA.remove(_PAGES_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            pages, buffered_bytes = [], 0
            for page in _read_file(archive_dir, entry):
                pages.append(page)
                buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(pages, schema)

    manifest = read_manifest(spark, archive_dir)
    partitioned_manifest = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_manifest.mapInArrow(read_partition, from_arrow_schema(schema))


def _manifest_path(archive_dir: str) -> str:
    return f"{archive_dir}/manifest"


def _find_revisit_originals(index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map each capture with a duplicated payload to the ``original`` capture that stores it."""
    first_capture = F.min(struct(isnull("page_id").alias("unnamed"), "page_id", "url"))
    duplicates = (
        index.where(col("length") >= min_revisit_bytes)
        .groupBy("content_hash")
        .agg(count("*").alias("copies"), first_capture.alias("original"))
        .where("copies > 1")
    )
    captures = (
        index.select(*_SORT_KEYS)
        .distinct()
        .withColumn("capture", xxhash64("url", "page_id"))
    )
    joined = join_group_facts(
        captures, duplicates, ["content_hash"], "copies", "capture"
    )
    return joined.select(*_SORT_KEYS, "original")


def _compress_records(
    rows: Iterable[dict], warc_date: str
) -> Iterator[tuple[str | None, bytes]]:
    """Yield the URL and gzip-compressed WARC record for each page."""
    for key, group in groupby(rows, itemgetter(*_SORT_KEYS)):
        capture, original = Capture(*key), None
        for row in group:
            if reference := row["original"]:
                original = Capture(
                    reference["url"], reference["page_id"], capture.content_hash
                )
                continue
            refers_to = None if capture == original else original
            record = format_record(capture, row["payload"], refers_to, warc_date)
            yield capture.url, zlib.compress(
                record, COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS
            )
            capture = capture._replace(repeat=capture.repeat + 1)


def _assign_file_numbers(
    members: Iterable[tuple[str | None, bytes]], file_bytes: int
) -> Iterator[tuple[int, str | None, bytes]]:
    """Prefix each (URL, gzip member) pair with its output file number."""
    file_number = size = 0
    for url, member in members:
        if size and size + len(member) > file_bytes:
            file_number, size = file_number + 1, 0
        size += len(member)
        yield file_number, url, member


def _write_file(
    archive_dir: str, stem: str, members: Iterable[tuple[int, str | None, bytes]]
) -> dict:
    filesystem, root = _resolve_filesystem(archive_dir)
    filesystem.create_dir(root)
    temp_path = f"{root}/_draft-{stem}-{uuid.uuid4().hex}"
    checksum = sha256()
    entry = {"records": 0, "bytes": 0}
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for _, url, member in members:
            stream.write(member)
            checksum.update(member)
            entry.setdefault("first_url", url)
            entry["last_url"] = url
            entry["records"] += 1
            entry["bytes"] += len(member)
    filename = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
    filesystem.move(temp_path, f"{root}/{filename}")
    return {**entry, "file": filename, "sha256": checksum.hexdigest()}


def _read_file(archive_dir: str, entry: dict) -> Iterator[dict]:
    filesystem, root = _resolve_filesystem(archive_dir)
    path, num_records = f"{root}/{entry['file']}", 0
    with filesystem.open_input_stream(path, compression="gzip") as stream:
        for num_records, page in enumerate(
            parse_records(io.BufferedReader(stream, 2**20)), 1
        ):
            yield {**page, "file": entry["file"]}
    if (num_records, filesystem.get_file_info(path).size) != (
        entry["records"],
        entry["bytes"],
    ):
        raise ValueError(f"{entry['file']} differs from its entry in the manifest.")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for PyArrow, handling unescaped paths and the ``s3a`` scheme."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
