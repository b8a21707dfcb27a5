"""Access to the raw marketplace exports stored as Parquet.

Each export lives at ``<source_dir>/<table>.parquet``. Reads are lazy, so
column pruning and filter push-down reach the Parquet scan from whatever a
report selects.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tradewind.sources.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw export exactly as stored."""
    return spark.read.parquet(table_path(source_dir, name))


@dataclass
class Marketplace:
    """The nine raw tables of one marketplace snapshot, read on first use."""

    spark: SparkSession
    source_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.source_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def fact_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame, DataFrame]:
        """``order_items, shop_orders, buyers, order_reviews, order_payments`` in join order."""
        return self.order_items, self.shop_orders, self.buyers, self.order_reviews, self.order_payments
