"""Assertions that tolerate floating-point error but catch incorrect rows and tie-breaking."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from tests.support.brute_force import top_n_indices

TOLERANCE = 1e-7
_TIE_TOLERANCE = 1e-13


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _row_values(row) -> tuple:
    return tuple(row.values()) if isinstance(row, dict) else tuple(row)


def _is_float(value) -> bool:
    if isinstance(value, list | np.ndarray):
        return len(value) > 0 and isinstance(value[0], float)
    return isinstance(value, float)


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not _is_float(value)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(actual, expected) -> bool:
    if np.shape(actual) != np.shape(expected) or actual is None:
        return False
    return bool(
        np.all(
            np.abs(np.subtract(actual, expected)) <= TOLERANCE * (1 + np.abs(expected))
        )
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing columns by position."""
    actual, expected = (
        sorted(map(_row_values, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(_is_close(a, b) if _is_float(b) else a == b for a, b in pairs), (
            actual_row,
            expected_row,
        )


def assert_ranked_lists(
    rows: list[dict], scores_by_group, candidates: list[tuple]
) -> None:
    """Assert that ``rows`` are the top ten candidates for each group in ``scores_by_group``.

    The columns before ``rank`` form the group key, and those between ``rank`` and ``weight``
    identify the candidate. Scores follow the order of ``candidates``, which is also the tie-break
    order; NaN marks an ineligible candidate. Only scores that are very close, but not tied, may
    swap ranks.
    """
    index_by_candidate = {candidate: idx for idx, candidate in enumerate(candidates)}
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        columns, values = list(row), _row_values(row)
        rank_idx = columns.index("rank")
        weight_idx = columns.index("weight")
        groups[values[:rank_idx]].append(
            (row, index_by_candidate[values[rank_idx + 1 : weight_idx]])
        )

    for key, scores in scores_by_group:
        actual, expected = groups.pop(key, []), top_n_indices(scores)
        assert [row["rank"] for row, _ in actual] == list(
            range(1, len(expected) + 1)
        ), key
        assert len({idx for _, idx in actual}) == len(actual), key
        for (row, idx), expected_idx in zip(actual, expected):
            assert _is_close(row["weight"], scores[idx]), row
            assert _is_close(row["weight"], scores[expected_idx]), row
            assert (
                idx == expected_idx
                or abs(scores[idx] - scores[expected_idx]) > _TIE_TOLERANCE
            ), row
    assert not groups


def roc_auc(scores, labels) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.round(scores, 6)
    labels = np.array(labels, dtype=bool)
    return float(np.mean(np.sign(scores[labels, None] - scores[~labels]) + 1) / 2)
