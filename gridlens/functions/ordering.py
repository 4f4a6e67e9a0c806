"""Previous-row lookup in a long ordered sequence without a single-task window.

A window partitioned only by the sequence key would put a whole sequence (a
whole file, say) into one task.  Instead rows are cut into fixed-width buckets
of the ordering column: ``lag`` runs inside each bucket, and the first row of a
bucket takes the last row of the nearest earlier non-empty bucket, found on a
per-bucket summary that is ``bucket_width`` times smaller than the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def with_previous(df: DataFrame, part_cols: list[str], order_col: str, value_cols: list[str],
                  bucket_width: int = 1 << 16) -> DataFrame:
    """Add ``prev_<c>`` for each value column and ``has_prev`` (a previous row exists)."""
    d = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    w = Window.partitionBy(*part_cols, "_bucket").orderBy(order_col)
    for c in value_cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    d = d.withColumn("_first", F.row_number().over(w) == 1)
    last = d.groupBy(*part_cols, "_bucket").agg(*[F.max_by(c, order_col).alias(f"_last_{c}") for c in value_cols])
    wb = Window.partitionBy(*part_cols).orderBy("_bucket")
    last = last.select(*part_cols, F.lead("_bucket").over(wb).alias("_bucket"),
                       *[f"_last_{c}" for c in value_cols], F.lit(True).alias("_has_last"))
    out = d.join(last, [*part_cols, "_bucket"], "left")
    cols = [F.when(F.col("_first"), F.col(f"_last_{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in value_cols]
    has_prev = (~F.col("_first") | F.col("_has_last").isNotNull()).alias("has_prev")
    return out.select(*df.columns, *cols, has_prev)
