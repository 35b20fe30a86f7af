"""Column expressions shared across jobs."""

from riskloom.functions.columns import (
    amount_tier,
    day_of_window,
    hour_of_day,
    is_business_hours,
    is_night,
    pct,
    safe_ratio,
    TIER_ORDER,
)
from riskloom.functions.grid import THRESHOLD_GRID, grid_frame
