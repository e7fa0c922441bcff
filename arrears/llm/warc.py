"""Read and write web archives as seekable Zstandard bundles, with an index from record IDs to frames.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet table ``index``. Each task attempt
writes uniquely named bundles, and Spark commits only the index rows of successful attempts. All reads use
the index, so orphaned files from a lost executor are never read.

Executors open bundles with ``pyarrow.fs``, so the folder must be on a shared file system, HDFS or an object store.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.batches import arrow_schema, to_record_batch, materialize
from arrears.llm.seekable import SeekableReader, SeekableWriter
from arrears.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    Record,
    format_record,
    parse_records,
)
from arrears.operators.joins import join_lookup
from arrears.sources.files import qualify_path

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 2**18
BUNDLE_BYTES = 2**30
COMPRESSION_LEVEL = 3

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_FRAMES_PER_SPLIT = 8
_ROWS_PER_CHUNK = 256


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new archive and return its index.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is stored as a response and the others
    as revisits of it. Rows tied for that ID, or with a null ID, are responses. Duplicate rows produce duplicate
    records with the same record ID. ``fetched_at`` sets the record date, defaulting to write time if omitted or null.

    The index has ``record_id``, ``page_id``, ``bundle``, ``frame``, and ``offset`` and ``length`` within the
    decompressed frame. Fails if the folder already contains an index.
    """
    now = F.lit(datetime.now(UTC))
    timestamp = (
        now if fetched_at is None else F.coalesce(fetched_at.cast("timestamp"), now)
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.unix_seconds(timestamp).alias("second"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    captures = captures.withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    ).withColumn("record_id", _record_id())
    revisits = _find_revisits(captures.filter(F.length("payload") >= min_revisit_bytes))

    is_response = F.col("refers_to_record").isNull()
    records = captures.join(revisits, "record_id", "left").select(
        "record_id",
        F.when(is_response, RESPONSE).otherwise(REVISIT).alias("record_type"),
        "page_id",
        "url",
        "second",
        F.sha1("payload").alias("payload_digest"),
        "refers_to_record",
        F.when(is_response, F.col("payload")).alias("payload"),
    )
    spark = pages.sparkSession
    write_partition = partial(
        _write_bundles,
        _bundle_folder(spark, folder),
        frame_bytes,
        bundle_bytes,
        arrow_schema(_INDEX_SCHEMA),
    )
    records.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in an archive, with the columns of ``Record``. Bundles are split across tasks by frame."""
    frames = read_index(spark, folder).filter(F.col("offset") == 0)
    return _read(frames.withColumn("length", F.lit(None).cast("long")), folder)


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch records by ``record_id``, decompressing only the frames that contain them. Unknown IDs are ignored."""
    return _read(
        read_index(record_ids.sparkSession, folder).join(
            record_ids, "record_id", "left_semi"
        ),
        folder,
    )


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Copy ``inherited_columns`` from each response to its revisits, along with its ``page_id`` as ``refers_to``.

    ``records`` is scanned three times, so it should be materialized first.
    """
    is_revisit = F.col("record_type") == REVISIT
    responses = records.filter(~is_revisit)
    target = F.first(F.struct("page_id", *inherited_columns)).alias("target")
    targets = responses.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        target
    )
    resolved_columns = {name: F.col("target")[name] for name in inherited_columns} | {
        "refers_to": F.col("target.page_id")
    }
    revisits = (
        join_lookup(records.filter(is_revisit), targets, "refers_to_record")
        .withColumns(resolved_columns)
        .drop("target")
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID for a capture, so task retries produce the same IDs."""
    digest = F.sha2(F.to_json(F.struct("page_id", "url", "second", "content")), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-a$4-$5"
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return ``record_id`` and ``refers_to_record`` for captures whose payload also occurs under a larger page ID.

    Payloads are not shuffled.
    """
    digests = materialize(
        captures.select("content", "page_id", "record_id"), "payload-digests"
    )
    latest = F.max(F.struct("page_id", "record_id")).alias("latest")
    duplicates = (
        digests.groupBy("content")
        .agg(latest, F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    revisits = join_lookup(digests, duplicates, "content", "inner").filter(
        F.col("page_id") < F.col("latest.page_id")
    )
    return revisits.select(
        "record_id", F.col("latest.record_id").alias("refers_to_record")
    ).distinct()


def _bundle_folder(spark: SparkSession, folder: str) -> str:
    return quote(f"{qualify_path(spark, folder)}/bundles", safe=":/@")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch.slice(offset, _ROWS_PER_CHUNK).to_pylist()


def _to_record(row: dict) -> Record:
    timestamp = datetime.fromtimestamp(row.pop("second"), UTC)
    return Record(**row, date=f"{timestamp:%Y-%m-%dT%H:%M:%SZ}")


def _write_bundles(
    uri: str,
    frame_bytes: int,
    bundle_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = map(_to_record, _iter_rows(batches))
    for first_record in records:
        (file_system, path), name = FileSystem.from_uri(uri), f"{uuid4().hex}.warc.zst"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, frame_bytes, COMPRESSION_LEVEL)
            index_rows = _fill_bundle(
                writer, name, chain([first_record], records), bundle_bytes
            )
            while chunk := list(islice(index_rows, _ROWS_PER_CHUNK)):
                yield to_record_batch(list(zip(*chunk)), schema)


def _fill_bundle(
    writer: SeekableWriter, name: str, records: Iterator[Record], bundle_bytes: int
) -> Iterator[tuple]:
    for record in records:
        content = format_record(record)
        yield record.record_id, record.page_id, name, *writer.append(content), len(
            content
        )
        if writer.size >= bundle_bytes:
            break
    writer.finish()


def _read(locations: DataFrame, folder: str) -> DataFrame:
    """Read records from byte ranges within frames. A null ``length`` reads to the end of the frame."""
    spark = locations.sparkSession
    # Index rows are tiny compared to the frames they reference, so the partition count must not depend on their size.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    locations = locations.select("bundle", "frame", "offset", "length")
    splits = locations.repartition(
        n_partitions, "bundle", F.floor(F.col("frame") / _FRAMES_PER_SPLIT)
    )
    read_partition = partial(
        _read_indexed_records,
        _bundle_folder(spark, folder),
        arrow_schema(RECORD_SCHEMA),
    )
    return splits.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


@contextmanager
def _open_bundle(uri: str, name: str) -> Iterator[SeekableReader]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{path}/{name}") as stream:
        yield SeekableReader(stream, name)


def _read_indexed_records(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundle, bundle_rows in groupby(_iter_rows(batches), itemgetter("bundle")):
        with _open_bundle(uri, bundle) as reader:
            for frame_idx, locations in groupby(bundle_rows, itemgetter("frame")):
                frame = memoryview(reader.frame(frame_idx))
                chunks = [
                    bytes(frame[location["offset"] :][: location["length"]])
                    for location in locations
                ]
                yield to_record_batch(
                    list(zip(*chain.from_iterable(map(parse_records, chunks)))), schema
                )
