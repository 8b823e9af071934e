"""Column expressions shared by the operators."""

from parcelframe.functions.columns import (
    flag,
    is_missing,
    is_present,
    missing_count,
    nan_to_null,
    null_safe_not_equal,
    ratio_rounded,
    round_half_even,
)

__all__ = [
    "flag", "is_missing", "is_present", "missing_count", "nan_to_null",
    "null_safe_not_equal", "ratio_rounded", "round_half_even",
]
