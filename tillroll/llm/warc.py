"""Write web pages to WARC archives and read them back, recovering from corrupt records.

Tasks stream files directly through Arrow's file systems, so the folder must be accessible to every executor
under the same URI: a shared mount, HDFS or an object store. Each task streams one record at a time.
"""

import io
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lead,
    lit,
    replace,
    reverse,
    sequence,
    sha2,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.sieve import split_by_bloom_filter
from tillroll.llm.tasks import ship_library
from tillroll.llm.warc_records import (
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    scan_records,
)
from tillroll.operators import joins
from tillroll.sources.files import HadoopPath
from tillroll.sources.scratch import materialize, write_and_read

MANIFEST = "manifest.parquet"
GAP = "gap"
ENTRY_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("page_id", pa.int64()),
    ]
    + [
        (name, pa.string())
        for name in ("record_type", "record_id", "refers_to", "url", "date", "problem")
    ]
    + [("payload", pa.binary())]
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 2048
#: Size of a row containing a digest, relative to a row of a few integers.
_DIGEST_ROW_WEIGHT = 4


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to gzipped archives in a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. Archives roll over once they reach ``archive_bytes``;
    ``level`` is the gzip compression level. Returns each archive's ``path`` and ``length``, which are saved as the
    folder's manifest once all archives are complete. A failed task attempt may leave an orphan file that is not
    listed in the manifest.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Pages with a null id are
    always responses, as are duplicate rows of a payload's original page. Empty input produces an empty manifest.
    """
    ship_library(pages.sparkSession)
    output_path = HadoopPath(pages.sparkSession, folder)
    if output_path.exists():
        raise FileExistsError(folder)
    output_path.make_folder()
    uri = output_path.uri()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        members = (
            compress_gzip_member(_build_page_record(date=date, **row), level)
            for row in rows
        )
        for first_member in members:
            path = f"{uri}/pages-{TaskContext.get().partitionId():05}-{uuid4().hex}.warc.gz"
            length = 0
            fs, fs_path = _resolve_file_system(path)
            with fs.open_output_stream(
                fs_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                for member in chain([first_member], members):
                    length += file.write(member)
                    if length >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path], "length": [length]})

    archives = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, length long"
    )
    return write_and_read(archives, f"{folder}/{MANIFEST}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` and ``length`` from the manifest, falling back to a recursive file listing."""
    if HadoopPath(spark, f"{folder}/{MANIFEST}").exists():
        return spark.read.parquet(f"{folder}/{MANIFEST}")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(folder).select(
        url_decode(replace("path", lit("+"), lit("%2B"))).alias("path"), "length"
    )


def read_archives(
    archives: DataFrame, max_record_bytes: int = 1 << 29, split_bytes: int = 1 << 31
) -> DataFrame:
    """Read plain or gzipped archives, listed by ``path`` and ``length``, into one row per record or quarantined gap.

    Every row has its ``archive`` and byte range. Record rows also have ``record_type``, ``record_id``,
    ``refers_to``, ``url``, ``date``, ``payload`` and, if written by this module, ``page_id``. Gap rows have the type
    ``gap`` and their first validation error in ``problem``. Gzip checksums, headers, lengths and block digests are
    validated. Records larger than ``max_record_bytes`` are also quarantined. A gzip member may contain any number
    of records.

    Files larger than ``split_bytes`` are split across tasks, which produces the same rows but reads them twice.
    Input paths are deduplicated. Empty files, null paths and empty input produce no rows.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    ship_library(archives.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for entry in _read_split(max_record_bytes, **split):
                rows.append(
                    {
                        "archive": split["path"],
                        "start": entry.start,
                        "end": entry.end,
                        **_record_to_row(entry),
                    }
                )
                buffered_bytes += len(rows[-1].get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, ENTRY_SCHEMA)

    return _repartition_by_split(
        _parts(archives, max_record_bytes, split_bytes)
    ).mapInArrow(read_partition, from_arrow_schema(ENTRY_SCHEMA))


def resolve_revisits(entries: DataFrame, *response_cols: str) -> DataFrame:
    """Populate each revisit's ``response_cols``, such as ``payload``, from the response it refers to.

    Adds ``original_page_id``. This column and ``response_cols`` are null if the response is missing; non-revisit
    rows are unchanged. ``entries`` is scanned several times, so materialize it first.
    """
    is_revisit = col("record_type") == "revisit"
    originals = (
        entries.where(col("record_type") == "response")
        .select(
            col("record_id").alias("refers_to"),
            col("page_id").alias("original_page_id"),
            *response_cols,
        )
        .dropDuplicates(["refers_to"])
    )
    # Use a join key that no other step shares, so Spark can split partitions skewed by a heavily revisited response.
    join_key = reverse("refers_to").alias("link")
    revisits = entries.where(is_revisit).drop(*response_cols).select("*", join_key)
    resolved = revisits.join(
        originals.select(join_key, "original_page_id", *response_cols), "link", "left"
    ).drop("link")
    return entries.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _parts(archives: DataFrame, max_record_bytes: int, split_bytes: int) -> DataFrame:
    """Split files at record boundaries into rows of ``path``, ``start`` and ``stop`` (null for end of file).

    Each fixed-size byte range except a file's last yields the end of its last record as a candidate boundary. A
    range that starts inside a nested archive can mistake an inner record for a top-level one, but an earlier range
    then yields a larger offset, so the running maximum is used.
    """

    def find_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (
            byte_range for batch in batches for byte_range in batch.to_pylist()
        ):
            ends = (
                entry.end
                for entry in _read_split(max_record_bytes, **byte_range)
                if isinstance(entry, Record)
            )
            yield pa.RecordBatch.from_pylist(
                [{**byte_range, "stop": max(ends, default=0)}]
            )

    files = (
        archives.where(col("path").isNotNull())
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    zero = lit(0).cast("long")
    step = lit(split_bytes).cast("long")
    byte_ranges = (
        files.where(col("length") > step)
        .select(
            "path",
            explode(sequence(zero, col("length") - step - 1, step)).alias("start"),
        )
        .withColumn("stop", col("start") + step)
    )
    split_starts = files.select("path", zero.alias("start"))
    window = Window.partitionBy("path").orderBy("start")
    if not byte_ranges.isEmpty():
        boundaries = materialize(
            _repartition_by_split(byte_ranges).mapInArrow(
                find_boundaries, "path string, start long, stop long"
            )
        )
        split_starts = split_starts.union(
            boundaries.select("path", F.max("stop").over(window))
        ).distinct()
    return split_starts.withColumn("stop", lead("start").over(window))


def _repartition_by_split(splits: DataFrame) -> DataFrame:
    return splits.repartitionByRange(max(1, splits.count()), "path", "start")


def _read_split(
    max_record_bytes: int, path: str, start: int, stop: int | None
) -> Iterator[Record | Gap]:
    fs, fs_path = _resolve_file_system(path)
    with fs.open_input_file(fs_path) as file:
        yield from scan_records(
            io.BufferedReader(file, _BUFFER_BYTES),
            file.size(),
            max_record_bytes,
            start,
            stop,
        )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the id of the page that a duplicate revisits. Groups by digest, never by payload.

    If the duplicate digests are too many to broadcast, only pages that match a Bloom filter of them are shuffled.
    """
    html = coalesce("html", lit(""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        html.cast("binary").alias("payload"),
        sha2(html.cast("binary"), 256).alias("digest"),
        xxhash64(html).alias("quick_hash"),
    )
    hash_cols = ["digest", "quick_hash"]
    duplicates = materialize(
        hashed_pages.where(F.length("payload") >= min_bytes)
        .groupBy(hash_cols)
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    duplicate_count = duplicates.count()
    if _DIGEST_ROW_WEIGHT * duplicate_count <= joins.BROADCAST_ROWS:
        joined = hashed_pages.join(broadcast(duplicates), hash_cols, "left")
    else:
        candidates, unmatched = split_by_bloom_filter(
            hashed_pages, duplicates, "quick_hash", duplicate_count
        )
        joined = candidates.join(duplicates, hash_cols, "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    original_id = when(col("original") < col("page_id"), col("original"))
    return joined.drop("quick_hash").withColumn("original", original_id)


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    is_revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return serialize_record(fields, header if is_revisit else header + payload)


def _record_id(page_id: int | None, digest: str) -> str:
    """Derive the record id from the page, so a revisit can reference a response written by another task."""
    return f"<{(uuid4() if page_id is None else uuid5(NAMESPACE_URL, f'{page_id}/{digest}')).urn}>"


def _record_to_row(entry: Record | Gap) -> dict[str, object]:
    if isinstance(entry, Gap):
        return {"record_type": GAP, "problem": entry.problem}
    return {
        "page_id": _parse_page_id(entry.fields.get("page-id", "")),
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to": entry.fields.get("warc-refers-to"),
        "url": entry.fields.get("warc-target-uri"),
        "date": entry.fields["warc-date"],
        "payload": entry.payload,
    }


def _parse_page_id(value: str) -> int | None:
    try:
        return page_id if -(1 << 63) <= (page_id := int(value)) < 1 << 63 else None
    except ValueError:
        return None


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Hadoop leaves URIs unescaped, so percent-encode them for Arrow."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
