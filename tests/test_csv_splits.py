"""Check that reading a CSV file in splits returns the same rows as a single-task read. All test data is synthetic."""

import csv
import random

import pytest

from tests.support import configured, collect_sorted
from tillsight.sources import csv_splits
from tillsight.sources.csv_files import read_csv

SCHEMA = "n int, text string, more string"
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def write(path, rows, header=("n", "text", "more"), encoding="utf-8", **dialect):
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows([header, *rows])
    return str(path)


def make_edge_case_rows(count):
    rng = random.Random(count)
    fragments = [
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        ",",
        '","',
        '"\n"',
        " ",
        "\\",
        "#",
        "é手",
        "1,a,b\n",
    ]
    return [
        (
            n,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(9))) or None
                for _ in "ab"
            ),
        )
        for n in range(count)
    ]


def read_in_splits(spark, path):
    with configured(spark, SMALL_SPLITS_CONF):
        return read_csv(spark, path, SCHEMA, one_task_bytes=100)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"lineterminator": "\n", "encoding": "utf-8-sig", "quoting": csv.QUOTE_NOTNULL},
    ],
)
def test_reads_file_with_special_characters_in_multiple_splits(
    spark, tmp_path, caplog, options
):
    rows = [
        *make_edge_case_rows(400),
        (400, "7,looks,like records\n\n" * 500, "x" * 9000),
        (401, None, "\n"),
    ]
    path = write(tmp_path / "large.csv", rows, **options)
    if "lineterminator" not in options:
        rows = [
            (n, *(field and field.replace("\r\n", "\n") for field in fields))
            for n, *fields in rows
        ]
    result_df = read_in_splits(spark, path)
    assert (
        collect_sorted(result_df)
        == rows
        == collect_sorted(read_csv(spark, path, SCHEMA))
        and "stray" not in caplog.text
    )
    assert sum(name.endswith(".parquet") for name in result_df.inputFiles()) > 8


def test_split_read_matches_unsplit_read_for_small_large_and_irregular_files(
    spark, tmp_path, caplog
):
    write(tmp_path / "large.csv", make_edge_case_rows(100))
    write(tmp_path / "small.csv", [(1, "a\nb", "c")])
    valid_records = "".join(f'{n},a,""\n' for n in range(30))
    (tmp_path / "loose ends.csv").write_text(
        f'\nN,"text",more\n\n{valid_records}\n99,"no\nnewline",at the end'
    )
    for stray_quote_count in (1, 2):
        (tmp_path / f"stray {stray_quote_count}.csv").write_text(
            "n,text,more\n" + f'5,7" plate,x\n{valid_records}' * stray_quote_count
        )
    write(
        tmp_path / "old mac.csv",
        [(n, "a", "b") for n in range(30)],
        lineterminator="\r",
    )
    assert collect_sorted(read_in_splits(spark, str(tmp_path))) == collect_sorted(
        read_csv(spark, str(tmp_path), SCHEMA)
    )
    assert "3 large files have stray quotes" in caplog.text


def test_reads_record_exceeding_max_record_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 50)
    rows = [(1, "line\n" * 100, None)]
    assert (
        collect_sorted(read_in_splits(spark, write(tmp_path / "long.csv", rows)))
        == rows
    )


@pytest.mark.parametrize(
    ("heading", "row", "complaint"),
    [
        ("n more text", (1, "a", "b"), "header"),
        ("n text more", ("one", "a", "b"), "MALFORMED"),
        ("n text more", (1, "a"), "MALFORMED"),
    ],
)
def test_raises_on_header_mismatch_or_malformed_record(
    spark, tmp_path, heading, row, complaint
):
    path = write(
        tmp_path / "broken.csv", [*make_edge_case_rows(20), row], heading.split()
    )
    with pytest.raises(Exception, match=complaint):
        read_in_splits(spark, path).collect()
