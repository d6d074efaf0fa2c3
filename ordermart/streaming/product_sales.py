"""Sales per product from two streams, orders and order lines, in whatever order they land.

Both are kept as appended changes.  A micro-batch looks up the lines that it or its orders concern, and
appends by how much each product's sales in each order changed.  So a line waits for its order as long
as it takes, and is taken back when the order is cancelled or the line moves elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.visibility import RunMarks
from ordermart.plans.marts import recognised
from ordermart.schemas import ORDER_ITEMS, ORDERS, WIDE_MONEY, Entity
from ordermart.streaming.state import AppendedState, newest, staged_changes

SUMS = ("lines", "units", "units_known", "revenue", "revenue_known")


def both(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw orders and lines as one stream; each row has one of the two."""
    return orders.select(F.lit("orders").alias("table"), F.struct("*").alias("orders")).unionByName(
        lines.select(F.lit("order_items").alias("table"), F.struct("*").alias("order_items")), allowMissingColumns=True)


def _summed(changes: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(WIDE_MONEY if c == "revenue" else "long").alias(c) for c in SUMS]
    return changes.groupBy("product_id", "order_id").agg(*sums)


class ProductSales:
    """Units, orders and revenue per product, kept under ``base``."""

    def __init__(self, spark: SparkSession, base: str, marks: RunMarks):
        self.marks = marks
        self.orders = AppendedState(spark, f"{base}/orders", lambda rows: newest(rows, ORDERS))
        self.lines = AppendedState(spark, f"{base}/lines", lambda rows: newest(rows, ORDER_ITEMS))
        self.sales = AppendedState(spark, f"{base}/sales", _summed)

    def _staged(self, batch: DataFrame, entity: Entity) -> DataFrame:
        raw = batch.where(F.col("table") == entity.name).select(f"{entity.name}.*")
        return staged_changes(raw, entity, self.marks)

    def _counted(self, concerned: DataFrame, before: int, sign: int) -> DataFrame | None:
        """Sales of some lines as they were before a micro-batch, added (1) or taken away (-1)."""
        lines, orders = self.lines.changes(before), self.orders.changes(before)
        if lines is None or orders is None:
            return None
        lines = newest(lines.join(concerned, "order_item_id", "left_semi"), ORDER_ITEMS)
        orders = newest(orders.join(lines.select("order_id"), "order_id", "left_semi"), ORDERS)

        def known(c: str) -> Column:
            return F.when(F.col(c).isNotNull(), sign).otherwise(0)

        return lines.join(recognised(orders).select("order_id"), "order_id").select(
            "product_id", "order_id", F.lit(sign).alias("lines"), (sign * F.coalesce("quantity", F.lit(0))).cast("long").alias("units"),
            known("quantity").alias("units_known"), (sign * F.coalesce("line_amount", F.lit(0))).cast(WIDE_MONEY).alias("revenue"),
            known("line_amount").alias("revenue_known"))

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Take in one micro-batch; running it again gives the same."""
        orders = self.orders.append(self._staged(batch, ORDERS), epoch)
        lines = self.lines.append(self._staged(batch, ORDER_ITEMS), epoch)
        # Any line that was ever in a changed order; those that have left it change nothing.
        waiting = self.lines.changes(epoch + 1).join(orders.select("order_id"), "order_id", "left_semi")
        concerned = waiting.select("order_item_id").unionByName(lines.select("order_item_id")).distinct()
        changes, before = self._counted(concerned, epoch + 1, 1), self._counted(concerned, epoch, -1)
        changed = _summed(changes if before is None else changes.unionByName(before))
        self.sales.append(changed.where(" OR ".join(f"{c} != 0" for c in SUMS)), epoch)

    def current(self) -> DataFrame | None:
        """Sales per product now.  Nulls are left out of sums; a sum of nulls only is null."""
        changes = self.sales.changes()
        if changes is None:
            return None
        return _summed(changes).where("lines > 0").groupBy("product_id").agg(
            F.when(F.sum("units_known") > 0, F.sum("units")).alias("units_sold"), F.count(F.lit(1)).alias("order_count"),
            F.when(F.sum("revenue_known") > 0, F.sum("revenue")).cast(WIDE_MONEY).alias("revenue"))
