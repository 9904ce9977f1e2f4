"""Read raw sales exports as numbered text lines, so that malformed records can be preserved verbatim."""

from __future__ import annotations

import logging
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.ranking import with_row_number
from tillsight.sources.files import Folder

log = logging.getLogger(__name__)

CSV_GLOB = "*.[cC][sS][vV]*"


def _decode_metadata_field(field: str) -> Column:
    return F.url_decode(
        F.replace(F.col("_metadata")[field], F.lit("+"), F.lit("%2B"))
    ).alias(field)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(line_id, file_name, raw_text, file_path)`` for every line of the folder's CSV files.

    Non-CSV files are skipped with a warning. Large files are read in parallel splits, and lines are numbered by file
    path, split offset and position within the split.
    """
    if non_csv_files := [
        name
        for name in Folder(spark, folder).names("[^._]*")
        if not fnmatchcase(name, CSV_GLOB)
    ]:
        log.warning(
            "%s: not read, since they aren't CSV files: %s",
            folder,
            ", ".join(non_csv_files),
        )
    lines_df = spark.read.text(folder, pathGlobFilter=CSV_GLOB).select(
        _decode_metadata_field("file_name"),
        _decode_metadata_field("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_text"),
    )
    numbered_df = with_row_number(
        lines_df, [], ["file_path", "split", "position"], "line_id"
    )
    return numbered_df.select("line_id", "file_name", "raw_text", "file_path")
