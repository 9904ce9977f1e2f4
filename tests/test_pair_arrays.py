"""Tests that aggregating and compressing pair counts is lossless across the int64 key range."""

from collections import Counter

import numpy as np
import pytest

from tillsight.functions.pair_arrays import (
    sum_by_pair_incrementally,
    compress_pair_counts,
    decompress_pair_counts,
)


@pytest.mark.parametrize(
    "keys", [[0, 1, 2, 7], [-5, 3], [-(2**63), -1, 0, 2**40, 2**63 - 1]]
)
@pytest.mark.parametrize("pairs", [0, 1, 50])
def test_aggregated_pair_counts_round_trip_through_compression(keys, pairs):
    rng = np.random.default_rng(1)
    chunks = [
        np.vstack([rng.choice(keys, (2, pairs)), np.ones(pairs, np.int64)])
        for _ in range(4)
    ]
    expected = Counter(
        (left, right) for chunk in chunks for left, right, _ in chunk.T.tolist()
    )
    pair_counts = decompress_pair_counts(
        *compress_pair_counts(
            sum_by_pair_incrementally(chunks[0], chunks[1:], pairs_per_fold=10)
        )
    )
    assert pair_counts.T.tolist() == sorted(
        [*pair, count] for pair, count in expected.items()
    )
