"""Places on a Hilbert curve, for tables that are read by any of several columns.

Every column is cut into slices that hold equally many rows, so each row lies in
one cell of a grid.  The curve visits all cells of the grid, each next to the one
before; rows that are near on it have near values in every column.  A stretch of
the curve, stored as one file, thus covers a small range of each column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.operators.ordering import global_running_total

# Halvings of each column: 8 give 256 slices, and 16 million cells for three columns.
LEVELS = 8


def _turns(axes: int) -> list[int]:
    """The curve's course through one halving of all axes, for every way it can enter.

    An entry is a corner and an axis.  Element ``entry * 2^axes + corner`` holds
    ``next entry * 2^axes + order``: when the curve visits that corner, and how it enters there.
    """
    corners = 1 << axes

    def rotated(bits: int, by: int) -> int:
        by %= axes
        return (bits << by | bits >> (axes - by)) % corners

    gray = [i ^ i >> 1 for i in range(corners)]
    turns = []
    for entry in range(corners * axes):
        start, axis = divmod(entry, axes)
        for corner in range(corners):
            order = gray.index(rotated(corner ^ start, -axis - 1))
            first = gray[(order - 1) // 2 * 2] if order else 0
            odd = order - 1 + order % 2
            ones = (~odd & odd + 1).bit_length() - 1 if order else 0
            turns.append(((start ^ rotated(first, axis + 1)) * axes + (axis + ones + 1) % axes) * corners + order)
    return turns


def curve_places(slices: Sequence[np.ndarray], levels: int = LEVELS) -> np.ndarray:
    """The places on the curve of cells with these slice numbers, each from 0 to ``2^levels - 1``."""
    corners = 1 << len(slices)
    turns = np.array(_turns(len(slices)))
    place = np.zeros(len(slices[0]), "int64")
    entry = np.zeros(len(slices[0]), "int64")
    for level in reversed(range(levels)):
        corner = sum((s >> level & 1) << i for i, s in enumerate(slices))
        entry, order = np.divmod(turns[entry * corners + corner], corners)
        place = place * corners + order
    return place


def slice_bounds(df: DataFrame, columns: Sequence[str], levels: int = LEVELS) -> list[list[str]]:
    """Per column, the values (as text) that start its second and later slices.

    Counts every row, summed per value first.  At most ``2^levels - 1`` bounds
    a column reach the driver, however large the table.
    """
    values = F.array(*[F.struct(F.lit(i).alias("axis"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    counts = (df.select(F.explode(values).alias("_v")).groupBy("_v.axis", "_v.value").agg(F.count(F.lit(1)).alias("n")))
    ranked = global_running_total(counts, [F.col("axis"), F.col("value").asc_nulls_first()], "n", running="upto")
    # Each axis counts every row once, NULLs included, so axis i ends at (i + 1) times the rows.
    rows = (ranked.agg(F.max("upto")).first()[0] or 0) // len(columns)
    middle = F.col("upto") - F.col("n") / 2 - F.col("axis") * rows
    starts = (ranked.where(F.col("value").isNotNull())
              .groupBy("axis", F.floor(middle * (1 << levels) / F.lit(max(rows, 1))).alias("slice"))
              .agg(F.min("value").alias("value")).collect())
    return [sorted(r.value for r in starts if r.axis == i)[1:] for i in range(len(columns))]


def place_of(columns: Sequence[str], bounds: Sequence[Sequence[str]], levels: int = LEVELS) -> Column:
    """The place of a row's cell.  A value's slice is the number of ``bounds`` up to it, 0 for NULL."""
    stored = [np.array(b, dtype=object) for b in bounds]

    @F.pandas_udf("bigint")
    def place(*values: pd.Series) -> pd.Series:
        # The empty text is below every other, as NULL is.
        return pd.Series(curve_places([np.searchsorted(b, v.fillna("").to_numpy(dtype=object), side="right")
                                       for b, v in zip(stored, values)], levels))

    return place(*[F.col(c).cast("string") for c in columns])
