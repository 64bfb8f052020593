"""Column expressions shared by the operators."""

from keyflow.functions.text import (
    CONTROL_AND_SPACE,
    audit_line,
    contains_literal,
    epoch_millis,
    trimmed_utf16_length,
    upper_full,
    wrap_int32,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "audit_line",
    "contains_literal",
    "epoch_millis",
    "trimmed_utf16_length",
    "upper_full",
    "wrap_int32",
]
