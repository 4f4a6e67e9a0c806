"""Test helper: write a table's rows as arriving files, in load order."""

from pyspark.sql import functions as F


def cut_points(df, col, parts):
    lo, hi = df.agg(F.min(F.unix_micros(col)), F.max(F.unix_micros(col))).first()
    return [lo + (hi - lo) * i // parts for i in range(1, parts)]


def part(df, col, cuts, i):
    t = F.unix_micros(col)
    cond = F.lit(True)
    if i > 0:
        cond = cond & (t > cuts[i - 1])
    if i < len(cuts):
        cond = cond & (t <= cuts[i])
    return df.where(cond)


def land(df, col, cuts, folder, parts):
    for i in parts:
        part(df, col, cuts, i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
