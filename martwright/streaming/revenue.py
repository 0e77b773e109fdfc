"""Incrementally aggregate monthly store revenue, handling duplicates, corrections and late sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import MONEY_TOTAL_TYPE
from martwright.streaming.sales import SalesJob
from martwright.streaming.sinks import KeyedTable

_GROUP_COLUMNS = ("store_name", "year", "month_number")


def _revenue_deltas(sales: DataFrame, sign: int) -> DataFrame:
    return sales.select(
        "store_name",
        F.year("sale_date").cast("smallint").alias("year"),
        F.month("sale_date").cast("smallint").alias("month_number"),
        (F.col("total_sale_amount") * sign)
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_revenue"),
        F.lit(sign).alias("total_transactions"),
    )


class StoreRevenue(SalesJob):
    """Maintains ``totals`` over the latest version of each sale.

    A newer version adds its own amount and retracts the amount of the version it replaces, even if
    that version belonged to a different month or store.
    """

    sale_columns = ("transaction_id", "store_name", "sale_date", "total_sale_amount")

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.totals = KeyedTable.of_sums(self.table("totals"), _GROUP_COLUMNS)

    def book(self, added: DataFrame, replaced: DataFrame, batch_id: str) -> None:
        deltas = _revenue_deltas(added, 1).union(_revenue_deltas(replaced, -1))
        self.totals.update(self.totals.merge(deltas), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().filter(F.col("total_transactions") > 0)
