"""Access to a warehouse folder holding one Parquet table per name."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables (``<folder>/<name>.parquet``).

    Each table is opened once per warehouse object; reads stay lazy, so
    Catalyst prunes columns and pushes filters into every scan.
    """

    spark: SparkSession
    folder: str
    _opened: dict = field(default_factory=dict, compare=False, repr=False)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    @property
    def comments(self) -> DataFrame:
        return self.table("cleaned_comments")

    @property
    def facts(self) -> DataFrame:
        return self.table("comment_facts")

    @property
    def span_hits(self) -> DataFrame:
        return self.table("span_hits")

    @property
    def theme_models(self) -> DataFrame:
        return self.table("theme_models")

    @property
    def exclusion_lines(self) -> DataFrame:
        return self.table("exclusion_lines")

    @property
    def knn_exemplars(self) -> DataFrame:
        return self.table("knn_exemplars")

    @property
    def knn_classes(self) -> DataFrame:
        return self.table("knn_classes")

    @property
    def run_ledger(self) -> DataFrame:
        return self.table("run_ledger")


def catalog_tables(
    spark: SparkSession,
    comments: str = "cleaned_comments",
    facts: str = "comment_facts",
) -> tuple[DataFrame, DataFrame]:
    """The comment and fact tables from the session catalog (any format the
    catalog serves); both stay lazy, so filters reach the source."""
    return spark.table(comments), spark.table(facts)
