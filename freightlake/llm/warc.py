"""Write web pages to sorted, sharded WARC files and read them back.

File names and contents are deterministic for the same pages and parameters, regardless of input
partitioning. Each file is written to a temporary path and renamed on completion, so task retries
are idempotent. Publishing the manifest commits the archive, which consists only of the files it
lists. Tasks access the folder through ``pyarrow.fs``.
"""

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    length,
    lit,
    lpad,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from freightlake.llm.batches import CHUNK_BYTES
from freightlake.llm.frames import materialize_to_scratch
from freightlake.llm.sampling import uniform
from freightlake.llm.warc_format import (
    Capture,
    CorruptArchiveError,
    decode_records,
    encode_record,
)
from freightlake.operators.skew import skew_join, shuffle_partitions
from freightlake.runtime.files import Folder

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "original_record_id": pa.string(),
        "payload": pa.binary(),
    }
)

_HEADER_BYTES = 500
_MIN_SHARD_BYTES = 2**20
# These three limits bound the size of the sort key sample used to choose shard boundaries.
_MAX_SHARDS = 10_000
_KEYS_PER_SHARD = 64
_URL_SORT_PREFIX_LENGTH = 200


def write_archive(
    pages_df: DataFrame,
    folder: str,
    shards: int | None = None,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Archive ``pages_df`` (``page_id``, ``url``, ``html``) in a new folder; return the manifest.

    Records are sorted by URL and range-partitioned into ``shards`` of roughly equal size, by
    default one per shuffle partition. Files roll over before their compressed size would exceed
    ``max_file_bytes``, so only a single-record file can be larger.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id, then
    URL, becomes a response record and the rest become revisit records. A page without an id is
    always a response. Null HTML becomes an empty payload and a null URL becomes ``about:blank``.
    Duplicate rows are written once, and empty input produces an empty manifest.
    """
    archive = Folder(pages_df.sparkSession, folder)
    if archive.exists(_MANIFEST_NAME):
        raise FileExistsError(f"{folder} already holds an archive")
    records_df = _prepare_records(pages_df)
    index_df = materialize_to_scratch(
        records_df.withColumn("size", length("payload")).drop("payload")
    )

    # Merge revisit metadata with its payload within the shard, so payloads are shuffled only once.
    keys = ["shard", "position", "page_id", "url", "content_key"]
    boundaries = _sample_shard_boundaries(index_df, shards)
    sorted_df = (
        records_df.unionByName(
            _find_revisits(index_df, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", _assign_shard(boundaries))
        .repartitionById(len(boundaries) + 1, "shard")
        .groupBy(*keys)
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("payload", "original")
            )
        )
        .sortWithinPartitions(*keys)
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_shards, uri=archive.uri, date=date, max_file_bytes=max_file_bytes
    )
    staging_name = archive.draft_name()
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(archive.child(staging_name))
    archive.rename(staging_name, _MANIFEST_NAME)
    return read_manifest(pages_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file with its shard, record count, size, SHA-256 and URL range."""
    path = Folder(spark, folder).child(_MANIFEST_NAME)
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(path)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in an archive, failing if a file's checksum does not match the manifest.

    A revisit has a null ``payload``; its ``original_record_id`` references the response storing it.
    """
    files_df = read_manifest(spark, folder).select("file", "sha256")
    read_partition = partial(_read_files, uri=Folder(spark, folder).uri)
    num_partitions = min(max(1, files_df.count()), shuffle_partitions(spark))
    return files_df.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return record metadata with full ``payload_bytes`` and each revisit's ``refers_to`` page."""
    payload_size = length("payload").cast("long")
    records_df = materialize_to_scratch(
        records_df.withColumn("payload_bytes", payload_size).drop("payload")
    )
    responses_df = records_df.where(col("record_type") == "response")
    lookup_df = responses_df.select(
        col("record_id").alias("original_record_id"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    revisits_df = records_df.where(col("record_type") == "revisit").drop(
        "payload_bytes"
    )
    resolved_df = skew_join(revisits_df, lookup_df, ["original_record_id"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _prepare_records(pages_df: DataFrame) -> DataFrame:
    page_id = col("page_id").cast("long")
    url = make_valid_utf8(col("url").cast("string"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    sort_key = concat_ws(
        " ", url.substr(1, _URL_SORT_PREFIX_LENGTH), lpad(F.hex(page_id), 16, "0")
    )
    return pages_df.select(
        sort_key.cast("binary").alias("position"),
        page_id.alias("page_id"),
        url.alias("url"),
        # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
        unhex(sha2(payload, 256)).alias("content_key"),
        payload.alias("payload"),
    )


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return records with duplicate payloads, each with a reference to its ``original``."""
    capture = struct("page_id", "url")
    eligible_df = index_df.where(
        (col("size") >= min_bytes) & col("page_id").isNotNull()
    )
    originals_df = eligible_df.groupBy("content_key").agg(
        F.min(capture).alias("original"), count("*").alias("copies")
    )
    duplicate_keys_df = materialize_to_scratch(
        originals_df.where(col("copies") > 1).drop("copies")
    )
    duplicates_df = skew_join(
        eligible_df.drop("size"), duplicate_keys_df, ["content_key"]
    )
    return duplicates_df.where(capture != col("original"))


def _sample_shard_boundaries(index_df: DataFrame, shards: int | None) -> list[bytes]:
    """Choose shard boundaries from a hash-based, size-weighted sample of sort keys."""
    weight = col("size").cast("long") + _HEADER_BYTES
    total_bytes = index_df.agg(F.sum(weight)).first()[0] or 1
    if shards is None:
        max_shards_by_size = math.ceil(total_bytes / _MIN_SHARD_BYTES)
        shards = min(
            shuffle_partitions(index_df.sparkSession), max_shards_by_size, _MAX_SHARDS
        )
    if not 1 <= shards <= _MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {_MAX_SHARDS}")
    probability = weight * (shards * _KEYS_PER_SHARD / total_bytes)
    sample_df = (
        index_df.where(uniform("position", "content_key") < probability)
        .select("position")
        .distinct()
    )
    keys = sorted(bytes(row.position) for row in sample_df.collect())
    return sorted(
        {keys[len(keys) * shard // shards] for shard in range(1, shards) if keys}
    )


def _assign_shard(boundaries: list[bytes]) -> Column:
    def find_shards(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in sort_keys.to_pylist()], pa.int32()
        )

    return arrow_udf(find_shards, "int")("position")


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, max_file_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, key=lambda row: row["shard"]):
        numbered_records = _assign_file_numbers(shard_rows, date, max_file_bytes)
        for file_number, records in groupby(
            numbered_records, key=lambda record: record[0]
        ):
            entry = _write_file(uri, f"pages-{shard:05}-{file_number:05}", records)
            yield pa.RecordBatch.from_pylist(
                [entry | {"shard": shard}], _MANIFEST_SCHEMA
            )


def _assign_file_numbers(
    rows: Iterator[dict], date: str, max_file_bytes: int
) -> Iterator[tuple[int, str, bytes]]:
    """Yield the file number, URL and compressed record for each row in a shard."""
    file_number = file_bytes = 0
    for row in rows:
        capture = Capture(row["page_id"], row["url"])
        original = row["original"] and Capture(**row["original"])
        record = encode_record(
            capture, row["payload"], row["content_key"], date, original
        )
        if file_bytes and file_bytes + len(record) > max_file_bytes:
            file_number, file_bytes = file_number + 1, 0
        file_bytes += len(record)
        yield file_number, capture.target, record


def _write_file(uri: str, stem: str, records: Iterator[tuple[int, str, bytes]]) -> dict:
    """Write and commit one file, and return its manifest entry."""
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(f"{folder}/_open")
    staging_path = f"{folder}/_open/{stem}-{uuid4().hex}"
    checksum = hashlib.sha256()
    entry = {"records": 0, "bytes": 0}
    with fs.open_output_stream(
        staging_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for _, url, record in records:
            stream.write(record)
            checksum.update(record)
            entry.setdefault("first_url", url)
            entry["last_url"] = url
            entry["records"] += 1
            entry["bytes"] += len(record)
    # Files are content-addressed, so an existing file with this name is identical.
    file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
    if fs.get_file_info(f"{folder}/{file_name}").type == FileType.NotFound:
        fs.move(staging_path, f"{folder}/{file_name}")
    else:
        fs.delete_file(staging_path)
    return entry | {"file": file_name, "sha256": checksum.hexdigest()}


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _read_file(uri, entry["file"], entry["sha256"]):
            rows.append(row)
            batch_bytes += _HEADER_BYTES + len(row["payload"] or b"")
            if batch_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


class _HashingReader:
    """Stream wrapper that maintains a running ``checksum`` of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.checksum.update(content)
        return content


def _read_file(uri: str, file_name: str, expected_sha256: str) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{folder}/{file_name}", compression=None) as stream:
        reader = _HashingReader(stream)
        for headers, body in decode_records(reader):
            page_id = headers.get("WARC-Page-ID")
            yield {
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "page_id": page_id and int(page_id),
                "url": headers["WARC-Target-URI"],
                "payload_digest": headers["WARC-Payload-Digest"],
                "original_record_id": headers.get("WARC-Refers-To"),
                "payload": body if headers["WARC-Type"] == "response" else None,
            }
    # Per-record digests cannot detect corrupt headers or missing records.
    if reader.checksum.hexdigest() != expected_sha256:
        raise CorruptArchiveError(f"{file_name} does not match the manifest")
