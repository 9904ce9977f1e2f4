"""Check that regression training reads compact stored columns rather than cached feature vectors."""

import pytest

from tests.support import measured
from tillsight.models.regression import fit_and_predict


def test_training_reads_under_ten_bytes_per_row(spark, warehouse, tmp_path):
    num_rows = 100_000
    train_df = spark.range(num_rows).selectExpr(
        "double(id % 7) x", "double(id % 5) y", "2 * x + y + 1 AS label"
    )
    with measured(spark, tmp_path) as metrics:
        predictions = fit_and_predict(
            train_df,
            train_df.limit(35),
            ["x", "y"],
            "gaussian",
            warehouse.model("line"),
        ).collect()
    assert [row.prediction for row in predictions] == pytest.approx(
        [row.label for row in predictions], abs=0.01
    )
    assert 0 < metrics["internal.metrics.input.bytesRead"] < 10 * num_rows
