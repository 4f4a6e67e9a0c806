"""Table writes: full replacement, partition replacement and keyed merges on Parquet.

Parquet has no MERGE or DELETE, so a merge reads the touched partitions, combines
them with the new rows, writes the result to a staging folder it creates, and
then replaces exactly those partitions from the staging copy (dynamic partition
overwrite).  Only the staging folder made by the same call is ever removed.
Replacing partitions is not atomic: allow one writer per table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.session import fresh_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _clustered(df: DataFrame, partition_by: list[str], sort_by: list[str]) -> DataFrame:
    """Range-partition on the partition and sort columns before a partitioned write.

    Each task then holds a contiguous run of partition values, so a partition
    directory gets one or two files instead of one per task, and the sampled
    range bounds keep tasks balanced even when one value holds many rows.
    """
    cols = partition_by + sort_by
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``; rows sorted within files for min/max skipping."""
    if partition_by:
        out = _clustered(df, partition_by, sort_by or [])
    elif sort_by:
        out = df.sortWithinPartitions(*sort_by)
    else:
        out = df
    w = out.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None,
                       touched: DataFrame | None = None) -> None:
    """Overwrite the partitions that ``df`` has rows for, and empty those of ``touched`` that it has none for.

    ``touched`` holds partition values; all other partitions stay as they are.
    """
    emptied = []
    if touched is not None and table_exists(df.sparkSession, path):
        filled = df.select(*[F.col(c).alias(f"_{c}") for c in partition_by]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_by]
        emptied = touched.select(*partition_by).distinct().join(filled, same, "left_anti").collect()
    (_clustered(df, partition_by, sort_by or [])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    none = df.drop(*partition_by).limit(0)
    for row in emptied:
        part = "/".join(_partition_folder(df.sparkSession, c, row[c]) for c in partition_by)
        if table_exists(df.sparkSession, f"{path}/{part}"):
            none.write.mode("overwrite").parquet(f"{path}/{part}")


def _partition_folder(spark: SparkSession, column: str, value) -> str:
    """``column=value`` as Spark names partition folders."""
    names = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return names.getPartitionPathString(column, None if value is None else str(value))


def _remove_own(spark: SparkSession, path: str) -> None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def partition_predicate(touched: DataFrame, partition_by: list[str]):
    """A literal filter selecting the given partitions, so the scan prunes the rest.

    The touched partition values are few (series x years, or dates of a refresh)
    and are gathered on the driver to build the predicate.
    """
    rows = touched.select(*partition_by).distinct().collect()
    if not rows:
        return F.lit(False)
    if len(partition_by) == 1:
        c = partition_by[0]
        values = [r[c] for r in rows if r[c] is not None]
        pred = F.col(c).isin(values) if values else F.lit(False)
        return pred | F.col(c).isNull() if len(values) < len(rows) else pred
    pred = None
    for r in rows:
        term = None
        for c in partition_by:
            eq = F.col(c).isNull() if r[c] is None else (F.col(c) == F.lit(r[c]))
            term = eq if term is None else term & eq
        pred = term if pred is None else pred | term
    return pred


def merge_into_partitions(spark: SparkSession, new_rows: DataFrame, path: str, partition_by: list[str],
                          key: list[str], order: str, sort_by: list[str] | None = None) -> None:
    """Upsert ``new_rows`` into the partitioned table at ``path``.

    Per key the row with the greatest ``order`` survives (existing or new), so
    replaying the same rows leaves the table unchanged.  Only partitions that
    receive new rows are rewritten.
    """
    staging = fresh_dir(spark, "merge-staging")
    cols = new_rows.columns
    # Land the new rows once: both the partition list and the merge read this copy.
    new_rows.write.mode("overwrite").parquet(f"{staging}/new")
    new_rows = spark.read.parquet(f"{staging}/new").select(*cols)
    merged = new_rows
    if table_exists(spark, path):
        existing = spark.read.parquet(path).where(partition_predicate(new_rows, partition_by)).select(*cols)
        merged = existing.unionByName(new_rows)
    others = [c for c in cols if c not in key and c != order]
    latest = merged.groupBy(*key).agg(*[F.max_by(c, order).alias(c) for c in others],
                                      F.max(order).alias(order)).select(*cols)
    latest.write.mode("overwrite").parquet(f"{staging}/merged")
    replace_partitions(spark.read.parquet(f"{staging}/merged"), path, partition_by, sort_by)
    _remove_own(spark, staging)
