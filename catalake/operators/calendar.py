"""Date spines for reports that must include days with no activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_date_range(df: DataFrame, date_col: str = "batch_date") -> Column:
    """Return a generator column of every date from the earliest to the latest in ``df``; no rows if it is empty."""
    dates = df.agg(F.sequence(F.min(date_col), F.max(date_col))).scalar()
    return F.explode(dates).alias(date_col)
