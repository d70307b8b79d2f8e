"""Reusable column expressions: text parsing, labels, rounding and hashing."""

from playlens.functions.hashing import md5_bucket, split_bucket
from playlens.functions.labels import (
    DATED_DECADES, band, decade_label, exact_mean_rounded, round_half_even,
    round_half_up,
)
from playlens.functions.parsing import decimal_number, whole_number

__all__ = [
    "DATED_DECADES", "band", "decade_label", "decimal_number",
    "exact_mean_rounded", "md5_bucket", "round_half_even", "round_half_up",
    "split_bucket", "whole_number",
]
