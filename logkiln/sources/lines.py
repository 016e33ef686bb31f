"""Read log files as numbered lines.

`spark.read.text` provides no line numbers, drops byte-order marks and accepts invalid UTF-8. This source instead
reads files in two passes, using chunks to split large files across tasks. The first pass only counts and validates.
Cumulative sums of those counts give each chunk its line and record offsets, so the second pass emits the final rows
and the text itself is never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.functions.text import WHITESPACE
from logkiln.operators.evaluation import materialize
from logkiln.operators.numbering import with_ordinal
from logkiln.operators.running import ID_BLOCK_BITS, id_block, with_running_aggregates
from logkiln.sources.files import flat_map_files, resolve_uri

CHUNK_BYTES = 8 * 2**20

_OPEN_COST_BYTES = 64 * 2**10
_MIN_TASK_BYTES = 2**20
_MAX_TASK_BYTES = 512 * 2**20
_SEARCH_BYTES = 64 * 2**10
_LINE_END = re.compile(rb"\r\n?|\n")
_CHUNK_COLUMNS = (
    "path",
    "size",
    "start",
    "stop",
    "records",
    "lines_before",
    "records_before",
)


class LineScan:
    """A two-pass line reader for a file list. The constructor eagerly runs the counting pass.

    Lines end at LF, CRLF or CR. A *record* is a non-blank line. A file containing any invalid UTF-8 is rejected
    and produces no lines.
    """

    def __init__(self, files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> None:
        self._parallelism = files.sparkSession.sparkContext.defaultParallelism
        offsets = F.explode(
            F.expr(f"sequence(0L, greatest(size - 1, 0), {chunk_bytes}L)")
        )
        chunks = files.withColumn("start", offsets).withColumn(
            "stop", F.expr(f"least(start + {chunk_bytes}, size)")
        )
        schema = (
            StructType(chunks.schema.fields[:])
            .add("lines", "long")
            .add("records", "long")
            .add("valid", "boolean")
        )
        chunk_counts = flat_map_files(
            chunks.repartition(self._parallelism, "path", "start"), _count_chunk, schema
        )

        file_window = Window.partitionBy("rank", "path")
        is_valid_file = F.bool_and("valid").over(file_window)
        chunk_stats = chunk_counts.withColumns(
            {
                "valid": is_valid_file,
                "records": F.when(is_valid_file, F.col("records")).otherwise(0),
                "lines_before": F.sum("lines").over(file_window.orderBy("start"))
                - F.col("lines"),
                "cost": F.expr(f"stop - start + {_OPEN_COST_BYTES}"),
            }
        )
        self._chunks = materialize(
            with_ordinal(chunk_stats, ["rank", "path", "start"]),
            records="coalesce(sum(records), 0)",
            cost="coalesce(sum(cost), 1)",
            files="count_if(start = 0)",
            rejected="count_if(start = 0 AND NOT valid)",
        )
        self.file_count: int = self._chunks.metrics["files"]
        self.record_count: int = self._chunks.metrics["records"]
        self.rejected_count: int = self._chunks.metrics["rejected"]

    def lines(self, *columns: str) -> DataFrame:
        """Return one row per line, with the requested file `columns`, a 1-based `line_no` and the unmodified `line`.

        `columns` can include any file list column and `files_before`, the file's 0-based position in load order.
        `record_no` numbers records from 1 across all files, ordered by file and then line. It is null for blank lines.
        """
        cost = self._chunks.metrics["cost"]
        num_tasks = max(
            math.ceil(cost / _MAX_TASK_BYTES),
            min(self._parallelism, math.ceil(cost / _MIN_TASK_BYTES)),
        )
        # Give each task a contiguous range of chunks, balanced by bytes, so that its records are consecutive.
        partition_id = F.expr(f"int(cost_before div {math.ceil(cost / num_tasks)})")
        readable_chunks = self._placed().filter("valid AND lines > 0")
        chunks = readable_chunks.repartitionById(
            num_tasks, partition_id
        ).sortWithinPartitions("ordinal")
        schema = (
            chunks.select(*columns)
            .schema.add("line_no", "long")
            .add("record_no", "long")
            .add("line", "string")
        )
        projected = chunks.select(*dict.fromkeys([*columns, *_CHUNK_COLUMNS]))
        return projected.mapInArrow(partial(_emit_lines, list(columns)), schema)

    def rejected(self) -> DataFrame:
        """Return the `rank` and `path` of each file that is not valid UTF-8."""
        return self._chunks.frame.filter("start = 0 AND NOT valid").select(
            "rank", "path"
        )

    def outcomes(self) -> DataFrame:
        """Return each file's `status` (rejected, empty or loaded), record count, and first and last record number."""
        files = self._placed().groupBy("rank", "path", "file_version")
        totals = files.agg(
            F.bool_and("valid"), F.sum("records"), F.min("records_before")
        )
        return totals.toDF(
            "rank", "path", "file_version", "valid", "records", "before"
        ).selectExpr(
            "rank",
            "path",
            "file_version",
            "CASE WHEN NOT valid THEN 'rejected' WHEN records = 0 THEN 'empty' ELSE 'loaded' END AS status",
            "records",
            "if(records > 0, before + 1, NULL) AS first_record_no",
            "if(records > 0, before + records, NULL) AS last_record_no",
        )

    def _placed(self) -> DataFrame:
        sum_inputs = {
            "records_before": "records",
            "cost_before": "cost",
            "files_before": "bigint(stop = size)",
        }
        totals = {name: ("sum", expr) for name, expr in sum_inputs.items()}
        blocks = [id_block("ordinal")] if self._chunks.rows > 2 ** ID_BLOCK_BITS else []
        return with_running_aggregates(
            self._chunks.frame, [], blocks, ["ordinal"], **totals
        ).fillna(0, list(totals))


def _count_chunk(chunk: dict) -> Iterator[dict]:
    try:
        lines = _read_chunk(chunk)
    except pa.ArrowInvalid:
        yield {**chunk, "lines": 0, "records": 0, "valid": False}
    else:
        yield {
            **chunk,
            "lines": len(lines),
            "records": int(_non_blank_mask(lines).sum()),
            "valid": True,
        }


def _emit_lines(
    columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, chunk in enumerate(batch.to_pylist()):
            lines = _read_chunk(chunk)
            record_mask = _non_blank_mask(lines)
            if record_mask.sum() != chunk["records"]:
                raise OSError(f"{chunk['path']} changed while it was being read")
            line_numbers = chunk["lines_before"] + np.arange(1, len(lines) + 1)
            record_numbers = pa.array(
                chunk["records_before"] + np.cumsum(record_mask), mask=~record_mask
            )
            file_columns = [
                pa.repeat(batch[name][row_index], len(lines)) for name in columns
            ]
            yield pa.record_batch(
                [*file_columns, line_numbers, record_numbers, lines],
                names=[*columns, "line_no", "record_no", "line"],
            )


def _non_blank_mask(lines: pa.Array) -> np.ndarray:
    return pc.binary_length(pc.utf8_trim(lines, WHITESPACE)).to_numpy() > 0


def _read_chunk(chunk: dict) -> pa.Array:
    """Read in full every line that starts within the chunk. Raises `ArrowInvalid` on invalid UTF-8."""
    fs, path = resolve_uri(chunk["path"])
    with fs.open_input_file(path) as file:
        start = _next_line_start(file, chunk["start"], chunk["stop"])
        end = (
            _next_line_start(file, chunk["stop"], chunk["size"])
            if start < chunk["stop"]
            else start
        )
        data = file.read_at(end - start, start)
    return pa.array(data.splitlines(), pa.binary()).cast(pa.string())


def _next_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the position of the first line starting at or after `offset`, or `limit` if none starts before it."""
    if offset in (0, limit):
        return offset
    for position in range(offset - 1, limit, _SEARCH_BYTES):
        # Read one byte of lookahead to check whether a trailing CR is part of a CRLF.
        line_end = _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, position))
        if line_end and line_end.start() < _SEARCH_BYTES:
            return min(position + line_end.end(), limit)
    return limit
