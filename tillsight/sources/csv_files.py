"""Lossless reading and writing of CSV with a header row, in the dialect that spreadsheets and databases expect."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.sources.csv_splits import file_id, split_records
from tillsight.sources.scratch import estimate_size_bytes

log = logging.getLogger(__name__)

MAX_SINGLE_TASK_BYTES = 128 * 2**20

# Spark's defaults trim values and escape with a backslash; both would alter product descriptions.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows to a new folder of CSV files. Sort order is preserved across the files in file name order."""
    rows.write.options(**_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    one_task_bytes: int = MAX_SINGLE_TASK_BYTES,
) -> DataFrame:
    """Read CSV files with an explicit schema. Empty strings become null, and quoted values may contain line breaks.

    Files larger than ``one_task_bytes`` are split across tasks, except those with malformed quoting, which log a
    warning. A missing path, a header that doesn't match the schema or a value of the wrong type raises an error.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    multiline_df = reader.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if estimate_size_bytes(multiline_df) <= one_task_bytes:
        return multiline_df
    is_large = F.col("_metadata.file_size") > one_task_bytes
    records_df, unsplittable_ids = split_records(
        spark.read.text(path, lineSep="\n").filter(is_large)
    )
    if unsplittable_ids:
        log.warning(
            "%s: %d large files have stray quotes or line ends, and get one task each",
            path,
            len(unsplittable_ids),
        )
    return multiline_df.filter(~is_large | file_id().isin(unsplittable_ids)).union(
        _parse_records(records_df, multiline_df.schema)
    )


def _parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    is_valid_header = (
        F.lower(F.replace("record", F.lit('"'))) == ",".join(schema.names).lower()
    )
    error_message = F.concat(
        F.lit(f"CSV header does not conform to the schema {schema.names}: "), "record"
    )
    is_data_row = (
        F.when(~F.col("is_heading"), True)
        .when(is_valid_header, False)
        .otherwise(F.raise_error(error_message))
    )
    parsed_row = F.from_csv(
        "record", schema.toDDL(), _CSV_OPTIONS | {"header": False, "mode": "FAILFAST"}
    )
    return (
        records_df.filter(is_data_row).select(parsed_row.alias("row")).select("row.*")
    )
