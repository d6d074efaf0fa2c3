"""Staged orders and daily revenue kept current from a stream of raw order rows.

The row of an order that staging would keep (the greatest by updated_at, ingested_at, then the remaining
columns) is the same in whatever order rows arrive, so a micro-batch only appends its own.  Revenue
changes by differences: an order that changed is taken off its old day and buyer and added to the new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.visibility import RunMarks
from ordermart.plans.marts import average, recognised
from ordermart.schemas import MONEY, ORDERS, WIDE_MONEY
from ordermart.streaming.state import AppendedState, newest, staged_changes

SUMS = ("orders", "gross", "gross_known", "net", "net_known")


def _summed(changes: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(WIDE_MONEY if c in ("gross", "net") else "long").alias(c) for c in SUMS]
    return changes.groupBy("order_date", "customer_id").agg(*sums)


def _counted(orders: DataFrame, sign: int) -> DataFrame:
    """What orders add to (1) or take from (-1) their day and buyer."""
    def amount(c: str) -> Column:
        return (sign * F.coalesce(c, F.lit(0))).cast(WIDE_MONEY)

    def known(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), sign).otherwise(0)

    return recognised(orders).select(
        "order_date", "customer_id", F.lit(sign).alias("orders"), amount("subtotal").alias("gross"), known("subtotal").alias("gross_known"),
        amount("total_amount").alias("net"), known("total_amount").alias("net_known"))


class OrderStream:
    """Orders, and revenue by day and buyer, kept under ``base``."""

    def __init__(self, spark: SparkSession, base: str, marks: RunMarks):
        self.marks = marks
        self.orders = AppendedState(spark, f"{base}/orders", lambda rows: newest(rows, ORDERS))
        self.revenue = AppendedState(spark, f"{base}/revenue", _summed)

    def take_orders(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Append a micro-batch's orders and return them."""
        return self.orders.append(staged_changes(batch, ORDERS, self.marks), epoch)

    def take_revenue(self, batch: DataFrame, epoch: int) -> None:
        """Append a micro-batch's orders and by how much they change the revenue."""
        keys = self.take_orders(batch, epoch).select("order_id")

        def state(before: int) -> DataFrame | None:
            rows = self.orders.changes(before)
            return None if rows is None else newest(rows.join(keys, "order_id", "left_semi"), ORDERS)

        old, changes = state(epoch), _counted(state(epoch + 1), 1)
        changed = _summed(changes if old is None else changes.unionByName(_counted(old, -1)))
        self.revenue.append(changed.where(" OR ".join(f"{c} != 0" for c in SUMS)), epoch)

    def daily_revenue(self) -> DataFrame | None:
        """Revenue per order day as the daily revenue mart has it."""
        changes = self.revenue.changes()
        if changes is None:
            return None

        def total(c: str) -> Column:
            return F.when(F.sum(f"{c}_known") > 0, F.sum(c)).cast(MONEY)

        days = _summed(changes).where("orders > 0").groupBy("order_date").agg(
            F.sum("orders").alias("order_count"), F.count("customer_id").alias("customer_count"),
            total("gross").alias("gross_revenue"), total("net").alias("net_revenue"))
        return days.withColumn("avg_order_value", average(F.col("net_revenue"), F.col("order_count")))
