"""Reading the input tables.

Inputs are Parquet datasets named after the table, ``<folder>/<name>.parquet``
(a single file or a directory of part files). Reads are lazy: only the
columns a job selects reach the scan, and filters are pushed into it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("member_months", "core_medical_claim", "medical_claim", "pharmacy_claim",
                "calendar", "terminology", "provider")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class ClaimsTables:
    """The seven inputs of both jobs, read on first use from one folder."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
