"""Attaching global totals to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of ``totals`` to every row of ``df``.

    ``totals`` must be a global aggregate (``DataFrame.agg`` without grouping),
    which has exactly one row, so broadcasting it is always safe and the big
    side is never shuffled.
    """
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )
