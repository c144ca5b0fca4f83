"""Column expressions shared by the operators."""

from linepulse.functions.columns import (
    clip,
    contains_test,
    guarded_ratio,
    has_text,
    is_maintenance_code,
    ms_to_hours,
    nan_to_null,
    pair_label,
)
