"""How each landing run changed the revenue of past days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.scd2_replay import candidates, current_rows
from ordermart.plans.history import replay_rows
from ordermart.plans.staging import clean_orders
from ordermart.schemas import MONEY, ORDERS, RECOGNISED_STATUSES, WIDE_MONEY


def restatements(raw_orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and order day whose orders or net revenue changed: both figures before and after the run.

    ``runs`` numbers the succeeded runs (``plans.history.run_table``).  An order counts on its day from the run that
    makes its current row recognised until one that changes it, so each change takes the old row's figures
    off its day and adds the new one's.  Sums of these over the runs give a day's figures after any run,
    without building a mart for each.
    """
    cand = candidates(replay_rows(ORDERS, raw_orders, runs, clean_orders), "order_id", ORDERS.staged_columns)
    last = runs.agg(F.max("_run")).first()[0] or 0
    current = current_rows(cand, runs, "order_id", 1, last)
    before = F.lag("_cur").over(Window.partitionBy("order_id").orderBy("_run"))

    def counted(row: str, sign: int) -> Column:
        amount = F.coalesce(F.col(f"{row}.total_amount"), F.lit(0)).cast(WIDE_MONEY)
        return F.when(F.col(f"{row}.order_status").isin(list(RECOGNISED_STATUSES)), F.struct(
            F.col(f"{row}.order_date").alias("order_date"), F.lit(sign).alias("orders"), (sign * amount).cast(WIDE_MONEY).alias("revenue")))

    moves = current.withColumn("_prev", before).select(
        "_run", F.explode(F.array_compact(F.array(counted("_prev", -1), counted("_cur", 1)))).alias("_m")).select("_run", "_m.*")
    changes = moves.groupBy("_run", "order_date").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast(WIDE_MONEY).alias("revenue"))
    changes = changes.where((F.col("orders") != 0) | (F.col("revenue") != 0))
    # At most one row per run and day.
    so_far = Window.partitionBy("order_date").orderBy("_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = changes.select("_run", "order_date", "orders", "revenue", F.sum("orders").over(so_far).alias("orders_after"),
                             F.sum("revenue").over(so_far).alias("net_revenue_after"))
    return changes.join(F.broadcast(runs.select("_run", "batch_id")), "_run").select(
        "batch_id", "order_date", (F.col("orders_after") - F.col("orders")).alias("orders_before"), "orders_after",
        (F.col("net_revenue_after") - F.col("revenue")).cast(MONEY).alias("net_revenue_before"), F.col("net_revenue_after").cast(MONEY).alias("net_revenue_after"))
