"""Sinks: writing job outputs so that reruns replace rather than append."""

from __future__ import annotations

from pyspark.sql import DataFrame

from towerlens.session import ensure_checkpoint_dir


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table.

    With ``dynamic`` and partition columns, only the partitions present in
    ``df`` are replaced, so a rerun of one batch is idempotent and leaves the
    other batches alone. Returning the table read back lets callers continue
    from the stored result instead of recomputing its lineage.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to a partitioned Parquet table, replacing only the partitions it holds; it may be empty."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the cluster's checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
