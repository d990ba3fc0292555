"""Erase one visitor from stored datasets.

A privacy request covers every dataset in which the visitor's address stands:
typed columns, and also the raw text of lines that were set aside.  Rows are
removed from the stored files themselves.  Only the partitions that hold such
rows are written anew, and a dataset without any is left as it is, so running
the job again changes nothing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import scratch_dir


@dataclass(frozen=True)
class StoredDataset:
    """A Parquet dataset and where it holds addresses.

    ``address`` is a column that equals the address; ``text`` is one that may
    contain it.  ``partitioned_by`` names the partition columns, dates or
    numbers without nulls.
    """

    name: str
    path: str
    address: str | None = "client_ip"
    text: str | None = None
    partitioned_by: list[str] = field(default_factory=list)

    def belongs_to(self, address: str) -> Column:
        """Whether a row is about the visitor; never null."""
        exact = F.col(self.address) == address if self.address else F.lit(False)
        inside = mentions(F.col(self.text), address) if self.text else F.lit(False)
        return F.coalesce(exact, F.lit(False)) | F.coalesce(inside, F.lit(False))


def mentions(text: Column, address: str) -> Column:
    """Whether the text holds the address with no letter, digit or dot right before or after it."""
    return text.rlike(rf"(?<![A-Za-z0-9.]){re.escape(address)}(?![A-Za-z0-9.])")


def erase_rows(spark: SparkSession, dataset: StoredDataset, address: str) -> tuple[int, int]:
    """Remove the visitor's rows from one dataset; returns its rows before and those removed.

    What remains of the partitions concerned is complete in a scratch folder
    before any of them is replaced.  If replacing fails, the error names that
    folder.
    """
    rows, parts = spark.read.parquet(dataset.path), dataset.partitioned_by
    gone = dataset.belongs_to(address)
    # One row per partition.
    found = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("n"), F.count_if(gone).alias("removed")).collect()
    before, removed = sum(r["n"] for r in found), sum(r["removed"] for r in found)
    if not removed:
        return before, 0
    kept, staged = rows.filter(~gone), scratch_dir(spark, "rows-after-erasure")
    if parts:
        holding = [r for r in found if r["removed"]]
        touched = spark.createDataFrame(holding).select(*[F.col(c).cast(rows.schema[c].dataType) for c in parts])
        for c in parts:
            # The join alone would read the files of all partitions.
            kept = kept.filter(F.col(c).isin({r[c] for r in holding}))
        kept = kept.join(F.broadcast(touched), parts, "left_semi")
    kept.write.parquet(staged)
    remaining = spark.read.schema(kept.schema).parquet(staged)
    try:
        replaced = remaining.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        (replaced.partitionBy(*parts) if parts else replaced).parquet(dataset.path)
        for r in found:
            if parts and r["n"] == r["removed"]:
                # Nothing is left for this partition, so nothing has replaced it yet.
                folder = "/".join([dataset.path.rstrip("/"), *[f"{c}={r[c]}" for c in parts]])
                remaining.drop(*parts).limit(0).write.mode("overwrite").parquet(folder)
    except Exception as error:
        raise RuntimeError(f"{dataset.path} is replaced in part only; the rows that remain are in {staged}") from error
    return before, removed


def erase_visitor(spark: SparkSession, address: str, datasets: list[StoredDataset]) -> DataFrame:
    """dataset, rows_before, rows_removed, rows_after: erase the visitor at ``address`` from all ``datasets``.

    ``rows_after`` is counted in the stored files afterwards.
    """
    report = []
    for dataset in datasets:
        before, removed = erase_rows(spark, dataset, address)
        report.append((dataset.name, before, removed, spark.read.parquet(dataset.path).count()))
    return spark.createDataFrame(report, "dataset string, rows_before bigint, rows_removed bigint, rows_after bigint")
