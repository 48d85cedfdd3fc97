"""A plain, one-request-at-a-time replay of the cart log, used to check the Spark plans."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _none(v):
    return None if v is None or (not isinstance(v, (str, dict)) and pd.isna(v)) else v
