"""The 200-point threshold grid used by sweeps and threshold searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRID_POINTS = 200
GRID_START = 0.01
GRID_STOP = 0.99
# Step between grid points, computed once in doubles; point i is
# ``i * step + start`` and the last point is set to exactly ``stop``.
GRID_STEP = (GRID_STOP - GRID_START) / (GRID_POINTS - 1)

THRESHOLD_GRID: list[float] = [i * GRID_STEP + GRID_START for i in range(GRID_POINTS - 1)] + [GRID_STOP]

# Thresholds of the ten-point summary sweep.
TEN_POINT_THRESHOLDS = ["0.05", "0.10", "0.20", "0.30", "0.40", "0.50", "0.60", "0.70", "0.80", "0.90"]


def grid_frame(spark: SparkSession, grid: list[float] | None = None) -> DataFrame:
    """``(grid_index, threshold_raw)`` with one row per grid point."""
    pts = THRESHOLD_GRID if grid is None else grid
    schema = T.StructType([
        T.StructField("grid_index", T.IntegerType(), False),
        T.StructField("threshold_raw", T.DoubleType(), False),
    ])
    return spark.createDataFrame([(i, float(g)) for i, g in enumerate(pts)], schema)
