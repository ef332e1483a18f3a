"""The stored warehouse: reports that read its tables by name, and are tables themselves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martkit.functions import text as T
from martkit.functions.sql import as_
from martkit.plans import reports
from martkit.plans.warehouse import Star
from martkit.sources.tables import read_table, write_table

#: The directors' reports, each with the columns that tell its rows apart.
REPORTS = {
    "lead_time_overall": ["segment"],
    "lead_time_by_size_band": ["size_band"],
    "revenue_by_category": ["category_name", "category_group"],
    "revenue_by_size_category": ["size_band", "category_name"],
    "discount_effect_by_channel": ["channel"],
    "allocated_revenue_by_area": ["area_key"],
    "store_penetration": ["store_code"],
    "revenue_by_tier": ["tier"],
    "completeness_report": ["item"],
}


class StoredStar(Star):
    """A star made of the warehouse tables in the catalog.  It has no staging tables, so a report
    over it cannot read any."""

    def __init__(self, spark: SparkSession):
        super().__init__(None)
        self.store_dim = read_table(spark, "dim_store")
        self.category_dim = read_table(spark, "dim_category")
        self.area_dim = read_table(spark, "dim_area")
        self.bridge = read_table(spark, "bridge_store_area")
        self.date_dim = read_table(spark, "dim_date")
        self._fact = read_table(spark, "fact_order")

    def fact(self, store: bool = True, category: bool = True) -> DataFrame:
        return self._fact

    @property
    def lines(self) -> DataFrame:
        """The fact with the folded spelling of each row's category."""
        spellings = self.category_dim.selectExpr("category_key", as_(T.fold("raw_category"), "category_fold"))
        return self._fact.join(spellings, "category_key")


def figures(report: DataFrame, name: str, key: list[str]) -> DataFrame:
    """``(report, row_label, measure, value)``: every number of a report outside its ``key``."""
    measures = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name not in key]
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    label = F.concat_ws(" | ", *[F.col(k).cast("string") for k in key])
    return report.select(F.lit(name).alias("report"), label.alias("row_label"), cells.alias("cell")) \
                 .select("report", "row_label", "cell.*")


def publish_reports(spark: SparkSession) -> DataFrame:
    """Run the nine reports on the stored warehouse, write each as the table of its name, and return
    all their :func:`figures`."""
    star = StoredStar(spark)
    published = [figures(write_table(getattr(reports, name)(star), name)[0], name, key) for name, key in REPORTS.items()]
    return reduce(DataFrame.unionByName, published)
