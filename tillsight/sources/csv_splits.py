"""Split large CSV files into records in parallel, even when quoted values contain line breaks.

A task that starts mid-file can't tell locally whether it is inside a quoted value. Since quotes come in pairs, it is
inside one exactly when an odd number of quotes precede it (Ge et al., 2019). Each file is read once, in splits, and
materialized as chunks of lines. A running count over the chunks gives the quote parity at the start of each. Records
contained in one chunk are extracted locally; only the few that span chunks are shuffled and reassembled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.joins import broadcast_if_small
from tillsight.session import register_pickle_by_value
from tillsight.sources.scratch import materialize

register_pickle_by_value(__name__)

MAX_RECORD_BYTES = 64 * 2**20
CHUNK_POSITION_COLUMNS = ["split", "chunk"]

# Atomic groups prevent backtracking, which keeps matching linear and avoids stack overflows.
_CSV_RECORD_PATTERN = r'(?>"[^"]*"|[^"\r\n]+)++\r?'
_CHUNK_SCHEMA = (
    "file long, split long, chunk long, size long, odd_lines long, first_odd_end long, last_odd_start long,"
    " well_quoted array<boolean>, text binary"
)


def file_id() -> Column:
    """Return a hash of the row's source file path."""
    return F.xxhash64("_metadata.file_path")


def _is_well_quoted(
    data: np.ndarray, quote_offsets: np.ndarray, starts_in_quotes: int
) -> bool:
    """Check that quotes open and close only at field boundaries or as escaped pairs, and no line ends in a bare CR."""
    opening = quote_offsets[starts_in_quotes::2]
    closing = quote_offsets[1 - starts_in_quotes :: 2]
    cr_offsets = np.flatnonzero(data == ord("\r"))
    unquoted_crs = cr_offsets[
        quote_offsets.searchsorted(cr_offsets) % 2 == starts_in_quotes
    ]
    adjacency_rules = [
        (opening - 1, b',"\n'),
        (closing + 1, b',"\r\n'),
        (unquoted_crs + 1, b"\n"),
    ]
    return all(
        np.isin(data[offsets], list(allowed)).all()
        for offsets, allowed in adjacency_rules
    )


def _summarize_lines(lines: pa.Array) -> dict:
    """Return a chunk's text and record boundary statistics. An "odd line" is one with an odd number of quotes."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar(b"\n", lines.type)
    )
    text = joined[0].as_py() + b"\n"
    line_offsets = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy() + 1))
    data = np.frombuffer(text, np.uint8)
    quote_offsets = np.flatnonzero(data == ord('"'))
    odd_lines = np.flatnonzero(np.diff(quote_offsets.searchsorted(line_offsets)) % 2)
    return {
        "size": len(text),
        "odd_lines": len(odd_lines),
        "first_odd_end": line_offsets[odd_lines[0] + 1 if len(odd_lines) else -1],
        "last_odd_start": line_offsets[odd_lines[-1] if len(odd_lines) else -1],
        "well_quoted": [
            _is_well_quoted(data, quote_offsets, starts_in_quotes)
            for starts_in_quotes in (0, 1)
        ],
        "text": text,
    }


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one chunk row for each run of consecutive lines from the same batch and file split."""
    chunk_ids = count()
    for batch in filter(len, batches):
        files = batch["file"].to_numpy()
        splits = batch["split"].to_numpy()
        boundaries = (
            np.flatnonzero((files[1:] != files[:-1]) | (splits[1:] != splits[:-1])) + 1
        )
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            chunk_key = {
                "file": files[start],
                "split": splits[start],
                "chunk": next(chunk_ids),
            }
            yield pa.RecordBatch.from_pylist(
                [chunk_key | _summarize_lines(batch["line"][start:stop])]
            )


def _find_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Find the ``start`` and ``stop`` offsets of the complete records in each chunk.

    If a chunk starts mid-record, ``owner`` identifies the chunk in which that record began. A file is ``regular``
    (splittable) if its quoting is valid throughout and no record to be reassembled exceeds ``MAX_RECORD_BYTES``.
    """
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy(*CHUNK_POSITION_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    odd_before = F.coalesce(F.sum("odd_lines").over(preceding_window), F.lit(0))
    boundaries_df = chunks_df.drop("text").withColumns(
        {
            "opens_file": F.count("*").over(preceding_window) == 0,
            "well_quoted": F.col("well_quoted")[(odd_before % 2).cast("int")],
            "start": F.when(odd_before % 2 == 1, F.col("first_odd_end")).otherwise(0),
            "stop": F.when(
                (odd_before + F.col("odd_lines")) % 2 == 1, F.col("last_odd_start")
            ).otherwise(F.col("size")),
            "owner": F.max(
                F.when(F.col("odd_lines") > 0, F.struct(*CHUNK_POSITION_COLUMNS))
            ).over(preceding_window),
        }
    )
    overhang_df = boundaries_df.withColumn(
        "overhang", F.sum("start").over(Window.partitionBy("file", "owner"))
    )
    is_balanced = F.sum("odd_lines").over(file_window) % 2 == 0
    max_overhang = F.max("overhang").over(file_window)
    is_splittable = (
        F.bool_and("well_quoted").over(file_window)
        & is_balanced
        & (max_overhang <= MAX_RECORD_BYTES)
    ).alias("regular")
    return materialize(
        overhang_df.select(
            "file",
            *CHUNK_POSITION_COLUMNS,
            "opens_file",
            "start",
            "stop",
            "owner",
            is_splittable,
        )
    )


def _assemble_record_blocks(
    chunks_df: DataFrame, boundaries_df: DataFrame
) -> DataFrame:
    """Return ``file``, ``opens_file`` and ``text`` for blocks of complete records that cover the splittable files."""
    splittable_df = chunks_df.join(
        broadcast_if_small(boundaries_df.filter("regular")),
        ["file", *CHUNK_POSITION_COLUMNS],
    )
    start = F.col("start")
    stop = F.col("stop")
    size = F.col("size")
    position = F.struct(*CHUNK_POSITION_COLUMNS)

    def slice_text(begin: Column, end: Column) -> Column:
        return (
            F.substring("text", (begin + 1).cast("int"), (end - begin).cast("int"))
            .cast("string")
            .alias("text")
        )

    edge_fragments = F.array(
        F.struct(F.col("owner"), slice_text(F.lit(0), start)),
        F.struct(position.alias("owner"), slice_text(stop, size)),
    )
    fragments_df = (
        splittable_df.filter((start > 0) | (stop < size))
        .select("file", *CHUNK_POSITION_COLUMNS, F.inline(edge_fragments))
        .filter("text != ''")
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*CHUNK_POSITION_COLUMNS, "text")))["text"],
        "",
    )
    reassembled_df = (
        fragments_df.groupBy("file", "owner")
        .agg(F.lit(False), merged_text)
        .drop("owner")
    )
    return splittable_df.select("file", "opens_file", slice_text(start, stop)).union(
        reassembled_df
    )


def split_records(lines: DataFrame) -> tuple[DataFrame, list[int]]:
    """Split CSV files read as ``\\n``-delimited text into ``record`` rows, flagging headers with ``is_heading``.

    Also returns the ``file_id`` of each file skipped as unsplittable, for example because a quote doesn't enclose a
    whole value. Quote parity is unreliable in that case, so these files must be read sequentially.
    """
    lines_df = lines.select(
        file_id().alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"),
    )
    chunks_df = materialize(lines_df.mapInArrow(_build_chunks, _CHUNK_SCHEMA))
    boundaries_df = _find_record_boundaries(chunks_df)
    (unsplittable_ids,) = (
        boundaries_df.filter("NOT regular").agg(F.collect_set("file")).first()
    )
    records_df = _assemble_record_blocks(chunks_df, boundaries_df).select(
        "opens_file",
        F.posexplode(F.regexp_extract_all("text", F.lit(_CSV_RECORD_PATTERN), 0)).alias(
            "number", "record"
        ),
    )
    record = F.col("record")
    is_header = F.col("opens_file") & (F.col("number") == 0)
    # Match Spark's CSV reader: when lines end in CRLF, it also normalizes CRLF to LF inside quoted values.
    normalized = F.when(
        record.endswith("\r"), F.regexp_replace(record, r"\r(?=\n|\z)", "")
    ).otherwise(record)
    return (
        records_df.select(normalized.alias("record"), is_header.alias("is_heading")),
        unsplittable_ids,
    )
