"""Read CSV files delivered to an inbox, tagging each row with its file name and line number.

A delivery is the directory ``<inbox>/feed_name=<feed>/delivery_date=<yyyy-MM-dd>``. Files are
stored in it directly or, for multipart files, as ``file_name=<name>/first_line=<n>/<part>``.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.expressions import aggregate
from salesmart.sources.filesystem import Folder


def list_files(
    spark: SparkSession, inbox: str, feeds: Iterable[str]
) -> DataFrame | None:
    """List each file's ``path``, ``length``, ``feed_name`` and ``delivery_date``, or return None."""
    inbox_dir = Folder(spark, inbox)
    delivery_dirs = [
        name
        for feed in feeds
        for name in inbox_dir.glob(f"feed_name={feed}/delivery_date=*")
    ]
    if not delivery_dirs:
        return None
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([f"{inbox}/{name}" for name in delivery_dirs]).selectExpr(
        f"{_extract_path_part(1)} AS path",
        "length",
        f"{_extract_path_part(2)} AS feed_name",
        f"CAST({_extract_path_part(3)} AS date) AS delivery_date",
    )


def read_delivery(
    spark: SparkSession,
    inbox: str,
    delivery_date: date,
    feeds: Iterable[str],
    files: DataFrame | None = None,
) -> DataFrame:
    """Read a delivery as ``feed_name``, ``file_name``, ``line_number`` and ``line``, minus headers.

    Files are read in splits, so large files are processed in parallel. A line number is the line's
    position in its split plus the line count of earlier splits, computed in a separate scan. Empty
    lines are dropped but still counted. Pass ``files`` from ``list_files`` to read only those files.
    """
    delivery_dirs = [
        f"{inbox}/feed_name={feed}/delivery_date={delivery_date}" for feed in feeds
    ]
    lines = spark.read.text(
        delivery_dirs, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS scanned",
    )
    splits = aggregate(
        lines, ["path", "split"], first_scanned="min(scanned)", size="count(*)"
    )
    if files is not None:
        selected_paths = files.selectExpr("path AS wanted")
        splits = splits.join(
            selected_paths,
            F.expr(f"{_extract_path_part(1, 'path')} = wanted"),
            "left_semi",
        )
    preceding_line_count = "sum(size) OVER (PARTITION BY path ORDER BY split) - size"
    part_pattern = "r'/file_name=([^/]+)/first_line=([0-9]+)/[^/]+$'"
    first_line = (
        f"coalesce(try_cast(regexp_extract(path, {part_pattern}, 2) AS bigint), 1)"
    )
    multipart_file_name = _url_decode(
        _url_decode(f"regexp_extract(path, {part_pattern}, 1)")
    )
    single_file_name = _url_decode("substring_index(path, '/', -1)")
    split_offsets = splits.selectExpr(
        "path",
        "split",
        f"{_extract_path_part(2, 'path')} AS feed_name",
        f"if(path RLIKE {part_pattern}, {multipart_file_name}, {single_file_name}) AS file_name",
        f"{first_line} + {preceding_line_count} - first_scanned AS shift",
    )
    return (
        lines.join(split_offsets, ["path", "split"])
        .selectExpr(
            "feed_name",
            "file_name",
            "scanned + shift AS line_number",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        .where("line_number > 1 AND line <> ''")
    )


def _extract_path_part(group: int, path_column: str = "_metadata.file_path") -> str:
    """Return SQL extracting the inbox-relative path (group 1), feed (2) or delivery date (3)."""
    return f"regexp_extract({path_column}, '.*/(feed_name=([^/]+)/delivery_date=([^/]+)/.*)', {group})"


def _url_decode(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
