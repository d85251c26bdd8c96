"""Scalar column expressions."""

from promolift.functions.columns import (
    age_band,
    month_start,
    product_id_from_uri,
    ratio,
    split_part,
    utc_date,
)

__all__ = [
    "age_band",
    "month_start",
    "product_id_from_uri",
    "ratio",
    "split_part",
    "utc_date",
]
