"""Precipitation maps compared over growing neighbourhoods.

Rain forecast a few nodes away from where it fell counts as a miss and a false alarm node by node.  Comparing
the shares of wet nodes around each node tells at which distance a forecast becomes useful.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wxverify.functions.bands import PRECIP_EDGES

WIDTHS = (1, 3, 5, 11, 21, 41)
SKILL = "model string, horizon int, threshold int, width int, forecast_share double, observed_share double, skill double"


def square_sums(values: np.ndarray, width: int) -> np.ndarray:
    """For each cell of a map, the sum over the square of ``width`` cells (odd) centred on it."""
    reach = width // 2
    corner = np.zeros((values.shape[0] + 1, values.shape[1] + 1), np.int64)
    corner[1:, 1:] = values.cumsum(axis=0).cumsum(axis=1)
    (top, bottom), (left, right) = ((np.maximum(np.arange(n) - reach, 0), np.minimum(np.arange(n) + reach + 1, n)) for n in values.shape)
    return (corner[np.ix_(bottom, right)] - corner[np.ix_(top, right)]) - (corner[np.ix_(bottom, left)] - corner[np.ix_(top, left)])


def precipitation_neighbourhood_skill(grid: DataFrame, thresholds=tuple(int(e) for e in PRECIP_EDGES if e > 0), widths=WIDTHS) -> DataFrame:
    """Per model, horizon, threshold (mm) and width (nodes): mean shares of wet nodes around each node, and their skill.

    Skill is 1 where the shares agree everywhere and 0 where they never meet; it is NULL if no node is wet.  A
    neighbourhood holds only nodes with both values.  One map is one group, so a task holds a grid
    and its sums, whatever the number of stations behind it.
    """
    def compare(nodes: pd.DataFrame) -> pd.DataFrame:
        y, x = (nodes[c].to_numpy() - nodes[c].min() for c in ("iy", "ix"))
        shape = y.max() + 1, x.max() + 1

        def around(flags, width):
            values = np.zeros(shape, np.int64)
            values[y, x] = flags
            return square_sums(values, width)[y, x]

        sizes = {w: around(1, w) for w in widths}
        rows = []
        for t in thresholds:
            wet = [nodes[c].to_numpy() >= t for c in ("model_precipitation", "precipitation")]
            for w in widths:
                told, seen = (around(f, w) / sizes[w] for f in wet)
                most = (told ** 2).sum() + (seen ** 2).sum()
                rows.append((t, w, told.mean(), seen.mean(), 2 * (told * seen).sum() / most if most else None))
        out = pd.DataFrame(rows, columns=["threshold", "width", "forecast_share", "observed_share", "skill"])
        return out.assign(model=nodes["model"].iloc[0], horizon=nodes["horizon"].iloc[0])[[c.split()[0] for c in SKILL.split(", ")]]

    both = grid.where("precipitation is not null and model_precipitation is not null")
    return both.select("model", "horizon", "iy", "ix", "precipitation", "model_precipitation").groupBy("model", "horizon").applyInPandas(compare, SKILL)
