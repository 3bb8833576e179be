"""WARC archives: a writer that deduplicates payloads, and a reader that splits files across tasks.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a payload. Each task
therefore emits every candidate in its byte range with the offset of its successor. The real records are those on the
chain that starts at offset 0, and pointer jumping finds that chain in a logarithmic number of joins.

Tasks open files through PyArrow, which supports mounted file systems, HDFS, S3 and Google Cloud Storage.
"""

import gzip
import io
import itertools
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstone.llm import warc_format
from tillstone.sources.folders import Folder
from tillstone.sources.scratch import materialize

_RANGES_PER_TASK = 32
_BATCH_BYTES = 4 << 20

_POSITION_FIELDS = [
    ("path", pa.string()),
    ("offset", pa.int64()),
    ("successor", pa.int64()),
]
_CANDIDATES_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("jump", pa.int64()),
        ("stop", pa.int64()),
        ("size", pa.int64()),
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def write_warc(
    pages: DataFrame,
    location: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: str | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``. Returns each file's ``path`` and ``records``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id is written as a response
    record and the others as revisit records. Rows that share that id are also responses, and null ids sort last. A null
    html is treated as empty and a null url as ``about:blank``. Empty input writes no files. Raises ``FileExistsError``
    if the folder already contains archives.
    """
    folder = Folder(pages.sparkSession, location)
    if folder.last("*.warc*"):
        raise FileExistsError(f"{folder.location} already holds archives")
    folder.create()
    location, suffix = folder.location, ".warc.gz" if compress else ".warc"
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        # Each attempt writes its own hidden temp file, so a failed or speculative task leaves no partial archive.
        task, (file_system, root), record_count = (
            TaskContext.get(),
            _resolve_file_system(location),
            0,
        )
        file_name = f"part-{task.partitionId():05d}{suffix}"
        temp_path = f"{root}/.{file_name}.{task.taskAttemptId()}.open"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            for row in itertools.chain([first_row], rows):
                record = warc_format.serialize_page_record(**row, date=date)
                file.write(
                    gzip.compress(record, compresslevel=4, mtime=0)
                    if compress
                    else record
                )
                record_count += 1
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{location}/{file_name}"], "records": [record_count]}
        )

    return materialize(
        _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
            write_partition, "path string, records long"
        )
    )


def read_warc(
    spark: SparkSession, location: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read records from the ``.warc`` and ``.warc.gz`` files at ``location``, split into ranges of ``range_bytes``.

    Returns ``path``, ``offset``, ``length``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``page_id``,
    all ``headers`` keyed by lower-case name, and ``payload``. If a record cannot be parsed, the rest of its file is
    reported as one row of type ``damaged``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(location)
    )
    start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ).alias("start")
    ranges = files.where(F.col("length") > 0).select(
        "path", F.col("length").alias("size"), start
    )
    ranges = materialize(
        ranges.withColumn("stop", F.least(F.col("start") + range_bytes, "size"))
    )
    # These rows are tiny but expensive to process, so set the partition count explicitly instead of by data size.
    n_partitions = max(
        ranges.count() // _RANGES_PER_TASK, 2 * spark.sparkContext.defaultParallelism
    )

    def flat_map_ranges(df: DataFrame, func, schema: pa.Schema) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                (
                    out
                    for batch in batches
                    for row in batch.to_pylist()
                    for out in func(**row)
                ),
                schema,
            )

        return df.repartition(n_partitions, "path", "stop").mapInArrow(
            process_partition, from_arrow_schema(schema)
        )

    entry_points = _find_range_entry_points(
        materialize(
            flat_map_ranges(ranges, _scan_candidate_records, _CANDIDATES_SCHEMA)
        )
    )
    get_header = F.col("headers").getItem
    return flat_map_ranges(entry_points, _read_records, _RECORDS_SCHEMA).select(
        "path",
        "offset",
        (F.col("successor") - F.col("offset")).alias("length"),
        F.when(F.col("headers").isNull(), "damaged")
        .otherwise(get_header("warc-type"))
        .alias("record_type"),
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-refers-to").alias("refers_to"),
        get_header("warc-target-uri").alias("url"),
        get_header("warc-page-id").try_cast("long").alias("page_id"),
        "headers",
        "payload",
    )


def hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 form used in WARC files. Ten hex digits map to eight Base32 digits."""
    groups = [
        F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the id of each page's revisit target, if any, as ``original``. Groups by digest instead of full payload."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = df.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("page_id").alias("least"), F.count("*").alias("pages")
    ).where(F.col("pages") > 1)
    original_id = F.when(
        ~F.col("page_id").eqNullSafe(F.col("least")), F.col("least")
    ).alias("original")
    return df.join(materialize(duplicates), "digest", "left").select(
        "page_id", "url", "payload", original_id
    )


def _scan_candidate_records(
    path: str, size: int, start: int, stop: int
) -> Iterator[dict]:
    """Yield the candidate records in a byte range. ``jump`` is the offset where a chain leaves the range or breaks."""
    is_compressed = path.endswith(".gz")
    magic = warc_format.GZIP_MAGIC if is_compressed else warc_format.PLAIN_MAGIC
    successors = {0: size} if start == 0 else {}
    with _open(path) as file:
        file.seek(start)
        for match in re.finditer(
            re.escape(magic), file.read(stop - start + len(magic) - 1)
        ):
            if record := warc_format.read_record(
                file, start + match.start(), size, is_compressed
            ):
                successors[start + match.start()] = record.successor
    jumps = {size: None}
    for offset, successor in reversed(successors.items()):
        jump = jumps[offset] = jumps.get(successor, successor)
        yield {
            "path": path,
            "offset": offset,
            "successor": successor,
            "jump": jump,
            "stop": stop,
            "size": size,
        }


def _find_range_entry_points(candidates: DataFrame) -> DataFrame:
    """Find the first real record of each range by pointer jumping. After n iterations, 2^n ranges are resolved."""
    join_keys = ["path", "offset"]

    def get_jump_targets(nodes: DataFrame) -> DataFrame:
        return nodes.select("path", F.col("jump").alias("offset")).dropna().distinct()

    start_nodes = candidates.where(F.col("offset") == 0)
    nodes = start_nodes.unionByName(
        candidates.join(get_jump_targets(candidates), join_keys, "left_semi")
    )
    nodes = materialize(nodes.withColumn("reached", F.col("offset") == 0))
    while not nodes.where((F.col("offset") == 0) & F.col("jump").isNotNull()).isEmpty():
        reached_targets = get_jump_targets(nodes.where("reached")).withColumn(
            "landed", F.lit(True)
        )
        next_jumps = nodes.select(
            "path", F.col("offset").alias("jump"), F.col("jump").alias("onward")
        )
        joined = nodes.join(reached_targets, join_keys, "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        is_reached = F.coalesce("landed", "reached").alias("reached")
        nodes = materialize(
            joined.select(
                *join_keys, "stop", "size", F.col("onward").alias("jump"), is_reached
            )
        )
    return nodes.where("reached").select(*join_keys, "stop", "size")


def _read_records(path: str, offset: int, stop: int, size: int) -> Iterator[dict]:
    """Read records from a known record offset to the end of the range, and check that the next record is valid."""
    with _open(path) as file:
        while offset < size:
            record, base_row = warc_format.read_record(
                file, offset, size, path.endswith(".gz")
            ), {"path": path}
            if record is None:
                yield base_row | {"offset": offset, "successor": size}
            if record is None or offset >= stop:
                return
            content = {"headers": record.headers, "payload": record.payload}
            yield base_row | {"offset": offset, "successor": record.successor} | content
            offset = record.successor


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 512 + len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )


def _open(path: str) -> io.BufferedReader:
    file_system, file_path = _resolve_file_system(path)
    return io.BufferedReader(
        file_system.open_input_file(file_path), buffer_size=1 << 20
    )
