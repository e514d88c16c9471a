"""Column expressions shared by the operators."""

from tamperscope.functions.columns import (
    floor_to, next_tick, round2, round9,
    severity, spread_ok, utc_day,
)
from tamperscope.functions.hashing import gaussian, uniform
