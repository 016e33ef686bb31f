"""Write files delivered as table rows to a landing folder, or read their lines directly from the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.sources.files import source_label, write_files
from logkiln.store.folders import Folder

LARGE_CONTENT_BYTES = 2**20

_INVALID_NAME_PATTERN = r"\A\.{0,2}\z|\x00"


def land_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Write each delivery's `content` to `<folder>/<date landed>/<file_id>/<name>`, and return the file list.

    The list is ranked by `file_id` and includes `landed_at`. Original file names are preserved unless they are
    invalid on a file system.
    """
    root = Folder(deliveries.sparkSession, folder).uri
    name = F.substring_index("path", "/", -1)
    safe_name = F.when(
        name.rlike(_INVALID_NAME_PATTERN) | (F.octet_length(name) > 255), "unnamed"
    ).otherwise(name)
    contents = deliveries.select(
        F.col("file_id").alias("rank"),
        F.concat_ws(
            "/", F.lit(root), F.to_date("landed_at"), "file_id", safe_name
        ).alias("path"),
        source_label("source_label", "path").alias("source"),
        "landed_at",
        "content",
    )
    return write_files(contents, f"{root}.partial")


def split_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Split each valid UTF-8 delivery into one row per line: `file_id`, `landed_at`, 1-based `line_no` and `line`.

    Lines end at LF, CRLF or CR. Lines from large deliveries are repartitioned so that a single task does not have
    to decode them all.
    """

    def explode_lines(files: DataFrame) -> DataFrame:
        texts = files.selectExpr(
            "file_id", "landed_at", "string(content) AS text"
        ).filter("is_valid_utf8(text)")
        line_array = F.regexp_extract_all(
            "text", F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"), 1
        )
        exploded = texts.select("file_id", "landed_at", F.posexplode(line_array))
        return exploded.selectExpr(
            "file_id", "landed_at", "pos + 1L AS line_no", "col AS line"
        )

    is_large = f"octet_length(content) > {LARGE_CONTENT_BYTES}"
    large_file_lines = explode_lines(deliveries.filter(is_large)).repartition(
        "file_id", "line_no"
    )
    return explode_lines(deliveries.filter(f"NOT {is_large}")).union(large_file_lines)
