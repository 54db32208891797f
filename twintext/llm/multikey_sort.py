"""Multikey quicksort, from Bentley and Sedgewick, "Fast algorithms for sorting and searching
strings" (1997), vectorized with NumPy to partition all ranges at each recursion depth at once.
"""

import numpy as np

_BELOW, _EQUAL, _ABOVE = range(3)


def multikey_ranks(keys: np.ndarray) -> np.ndarray:
    """Rank each matrix row by the number of rows that sort before it; equal rows share a rank.

    Each range of rows is partitioned three ways on one column. Only the partition equal to the
    pivot advances to the next column, so a common prefix is read once.
    """
    n_rows, n_cols = keys.shape
    ranks = np.zeros(n_rows, np.int64)
    if not n_cols:
        return ranks
    # Shuffle the rows up front so that each range gets a random pivot.
    rows = np.random.default_rng(0).permutation(n_rows)
    values = keys[rows, 0]
    range_ids = np.zeros(n_rows, np.int64)
    starts, columns = np.zeros((2, 1), np.int64)
    while len(rows):
        pivots = np.empty(len(starts), keys.dtype)
        pivots[range_ids] = values
        row_pivots = pivots[range_ids]
        side = (values >= row_pivots).view(np.int8) + (values > row_pivots).view(
            np.int8
        )
        partition_ids = 3 * range_ids + side
        sizes = np.bincount(partition_ids, minlength=3 * len(starts))
        starts = np.repeat(starts, 3)
        columns = np.repeat(columns, 3)
        starts[_EQUAL::3] += sizes[_BELOW::3]
        starts[_ABOVE::3] += sizes[_BELOW::3] + sizes[_EQUAL::3]
        columns[_EQUAL::3] += 1

        unsorted = np.flatnonzero((sizes > 1) & (columns < n_cols))
        partition_to_range = np.full(len(sizes), -1)
        partition_to_range[unsorted] = np.arange(len(unsorted))
        range_ids = partition_to_range[partition_ids]
        done = np.flatnonzero(range_ids < 0)
        if len(done):
            ranks[rows[done]] = starts[partition_ids[done]]
            active = np.flatnonzero(range_ids >= 0)
            rows = rows[active]
            values = values[active]
            range_ids = range_ids[active]
            side = side[active]
        starts = starts[unsorted]
        columns = columns[unsorted]
        equal_to_pivot = np.flatnonzero(side == _EQUAL)
        values[equal_to_pivot] = keys[
            rows[equal_to_pivot], columns[range_ids[equal_to_pivot]]
        ]
    return ranks
