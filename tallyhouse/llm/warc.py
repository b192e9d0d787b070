"""Write web pages as sharded WARC archives, and read them back.

Pages are range-partitioned into shards by ``page_id``. Each shard is written by one task, which rolls over to a new
file whenever the compressed size would exceed a limit. Ranges, file names and contents depend only on the pages, so
reruns and task retries produce identical files. Each file is written under a temporary name and renamed on completion.
The manifest is committed last, and readers open only the files it lists.

Payloads are shuffled once. Revisits (duplicate payloads) are detected from the digests alone.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import SLICE_BYTES
from tallyhouse.llm.ranges import range_partition_id, sample_split_points
from tallyhouse.llm.steps import stored_steps
from tallyhouse.llm.warc_format import (
    CorruptArchiveError,
    PageKey,
    info_record,
    page_record,
    read_pages,
)
from tallyhouse.operators.frames import null_safe_join
from tallyhouse.sources import storage

SHARD_BYTES = 64 << 20
FILE_BYTES = 16 << 20
# Pages have no capture timestamp, and using the write time would make the output non-deterministic.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HEADER_BYTES = 512
_RECORD_KEY = ("page_id", "url", "digest")
_MANIFEST = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    shard_bytes: int = SHARD_BYTES,
    file_bytes: int = FILE_BYTES,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the file manifest.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the lowest id becomes a response record
    and the others become revisit records. A shard holds about ``shard_bytes`` before compression. A file holds at most
    ``file_bytes``, unless a single record is larger. ``folder`` must be accessible to PyArrow on all executors and must
    not contain a committed archive; an interrupted run can be retried in the same folder with the same pages.

    Null html is written as an empty payload. Null ids and URLs are read back as null. When choosing the response, null
    ids sort last and ties are broken by URL. Characters that are invalid in a URI are percent-encoded. Duplicate rows
    each get their own record, extra columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    if storage.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileExistsError(f"{folder} holds an archive already")
    folder = storage.qualify_path(spark, folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    records = records.withColumn("digest", F.unhex(F.sha2("payload", 256)))

    with stored_steps(spark, "warc") as materialize:
        index = materialize(
            records.select(*_RECORD_KEY, F.octet_length("payload").alias("bytes"))
        )
        split_points = sample_split_points(
            index, "page_id", F.col("bytes") + _HEADER_BYTES, shard_bytes
        )
        # The sort places each revisit marker row directly before its page, which avoids a join with the payloads.
        shards = (
            records.unionByName(
                _find_revisit_originals(index, revisit_from_bytes),
                allowMissingColumns=True,
            )
            .withColumn("shard", range_partition_id(F.col("page_id"), split_points))
            .repartitionById(len(split_points) + 1, "shard")
            .sortWithinPartitions("shard", *_RECORD_KEY, F.isnull("original"))
        )
        files = shards.mapInArrow(
            partial(_write_shards, folder, file_bytes, date),
            from_arrow_schema(_MANIFEST),
        )
        materialize(files).repartition(1).sortWithinPartitions("file").write.json(
            f"{folder}/manifest", mode="append"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` of a committed archive, with its ``records``, ``bytes`` and ``sha256``."""
    if not storage.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished archive")
    reader = spark.read.schema(from_arrow_schema(_MANIFEST))
    return reader.json(
        f"{storage.escape_glob(folder)}/manifest", mode="FAILFAST"
    ).distinct()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``write_archives``. A revisit has no ``payload``; ``refers_to`` is its original's id.

    Each task streams one file. The read fails on any size, record count or digest mismatch.
    """
    manifest = read_manifest(spark, folder)
    folder = storage.qualify_path(spark, folder)
    files = manifest.repartition(max(manifest.count(), 1))
    return files.mapInArrow(
        lambda entries: _read_files(entries, folder), from_arrow_schema(_RECORDS)
    )


def _find_revisit_originals(index: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Return a marker row for each page with a duplicated payload, naming its ``original`` (possibly itself)."""
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("lacks_id"), "page_id", "url")
    ).dropFields("lacks_id")
    originals = (
        index.where(F.col("bytes") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return null_safe_join(index, originals, ["digest"], "inner").select(
        *_RECORD_KEY, "original"
    )


def _write_shards(
    folder: str, file_bytes: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    for shard, rows in groupby(_rows(batches), itemgetter("shard")):
        members = _iter_gzip_members(rows, date)
        file_counter = count()
        member = next(members, None)
        while member:
            name = f"pages-{shard:05}-{next(file_counter):05}.warc.gz"
            temp_path = f"{path}/_{name}.{uuid.uuid4().hex}.open"
            warcinfo = info_record(name, date)
            digest = hashlib.sha256(warcinfo)
            size = len(warcinfo)
            num_records = 0
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=SLICE_BYTES
            ) as stream:
                stream.write(warcinfo)
                while member and (not num_records or size + len(member) <= file_bytes):
                    stream.write(member)
                    digest.update(member)
                    size, num_records, member = (
                        size + len(member),
                        num_records + 1,
                        next(members, None),
                    )
            _commit_file(file_system, temp_path, f"{path}/{name}", digest.digest())
            yield pa.record_batch(
                [[name], [num_records], [size], [digest.hexdigest()]], schema=_MANIFEST
            )


def _commit_file(
    file_system: fs.FileSystem, temp_path: str, final_path: str, sha256: bytes
) -> None:
    """Move a completed file to its final path. Accept an identical file from an earlier attempt; never overwrite."""
    if file_system.get_file_info(final_path).type == fs.FileType.NotFound:
        file_system.move(temp_path, final_path)
        return
    file_system.delete_file(temp_path)
    digest = hashlib.sha256()
    with file_system.open_input_stream(final_path, compression=None) as stream:
        while chunk := stream.read(SLICE_BYTES):
            digest.update(chunk)
    if digest.digest() != sha256:
        raise FileExistsError(f"{final_path} is there already, with other records")


def _iter_gzip_members(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    """Yield one compressed record per page from sorted page rows and revisit marker rows."""
    for (page_id, url, _), group in groupby(rows, itemgetter(*_RECORD_KEY)):
        original, duplicate_counter = None, count()
        for row in group:
            if row["original"]:
                original = PageKey(**row["original"])
            else:
                page = PageKey(page_id, url, next(duplicate_counter))
                yield page_record(
                    page, row["payload"], None if page == original else original, date
                )


def _read_files(
    entries: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    for entry in _rows(entries):
        name = entry["file"]
        buffer = []
        buffered_bytes = 0
        num_records = 0
        if file_system.get_file_info(f"{path}/{name}").size != entry["bytes"]:
            raise CorruptArchiveError(
                f"{name} does not have the {entry['bytes']} bytes that the manifest lists"
            )
        with file_system.open_input_stream(
            f"{path}/{name}", compression="gzip"
        ) as stream:
            for num_records, page in enumerate(
                read_pages(io.BufferedReader(stream, SLICE_BYTES)), 1
            ):
                buffer.append(page | {"file": name})
                buffered_bytes += _HEADER_BYTES + page["payload_bytes"]
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORDS)
                    buffer, buffered_bytes = [], 0
        if num_records != entry["records"]:
            raise CorruptArchiveError(
                f"{name} has {num_records} records, but the manifest lists {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path.

    Hadoop paths are not percent-encoded and use their own S3 schemes (``s3a`` and ``s3n``).
    """
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))
