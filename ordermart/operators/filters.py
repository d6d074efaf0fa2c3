"""Source-style filters and paging over staged tables.

Arguments that are ``None`` or empty are ignored; the others must all hold.
Values are passed as literals, so the conditions reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.clean import parse_instant
from ordermart.operators.ranking import top_k

MAX_PAGE = 500


def _given(v: str | None) -> bool:
    return v is not None and v != ""


def _where(df: DataFrame, conds: list[Column]) -> DataFrame:
    for c in conds:
        df = df.where(c)
    return df


def exact(col: str, value: str | None) -> list[Column]:
    return [F.col(col) == F.lit(value)] if _given(value) else []


def ignoring_case(col: str, value: str | None) -> list[Column]:
    return [F.lower(F.col(col)) == F.lower(F.lit(value))] if _given(value) else []


def changed_since(df: DataFrame, ts: str | None, col: str = "updated_at") -> DataFrame:
    """Rows whose ``col`` is at or after ``ts`` (ISO-8601 with Z or an offset); ``None`` keeps all."""
    if not _given(ts):
        return df
    return df.where(F.col(col) >= parse_instant(F.lit(ts)))


def filter_customers(df: DataFrame, status: str | None = None, city: str | None = None,
                     country: str | None = None) -> DataFrame:
    return _where(df, exact("customer_status", status) + ignoring_case("city", city)
                  + ignoring_case("country", country))


def filter_products(df: DataFrame, category: str | None = None, brand: str | None = None,
                    status: str | None = None) -> DataFrame:
    return _where(df, ignoring_case("category", category) + ignoring_case("brand", brand)
                  + exact("product_status", status))


def filter_orders(df: DataFrame, customer_id: str | None = None, status: str | None = None,
                  payment_method: str | None = None) -> DataFrame:
    return _where(df, exact("customer_id", customer_id) + exact("order_status", status)
                  + exact("payment_method", payment_method))


def filter_order_items(df: DataFrame, order_id: str | None = None, product_id: str | None = None) -> DataFrame:
    return _where(df, exact("order_id", order_id) + exact("product_id", product_id))


def lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """The row(s) of ``df`` whose ``key`` equals ``value`` exactly."""
    return df.where(F.col(key) == F.lit(value))


def page(df: DataFrame, order_key: str, limit: int = 100, offset: int = 0) -> DataFrame:
    """One limit/offset page in ``order_key`` order with total, page_limit, page_offset, returned, position."""
    if not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    total = df.select(F.count(F.lit(1))).scalar()
    rows = top_k(df, [F.col(order_key).asc_nulls_last()], limit, offset)
    returned = F.count(F.lit(1)).over(Window.partitionBy())
    return rows.select("position", *df.columns, total.alias("total"), F.lit(limit).alias("page_limit"),
                       F.lit(offset).alias("page_offset"), returned.cast("int").alias("returned"))
