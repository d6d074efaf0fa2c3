"""Reports over history, dimensions, facts and the landing log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.clean import clean_text
from ordermart.operators.visibility import succeeded_runs
from ordermart.plans.marts import UNKNOWN, recognised, version_attributes
from ordermart.schemas import MONEY, WIDE_MONEY, Entity

HOUR_MICROS = 3_600_000_000


def hours_between(later: Column, earlier: Column) -> Column:
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(HOUR_MICROS)).cast("double")


def timeline(history: DataFrame, key: str, value: str) -> DataFrame:
    """One key's versions in time order (start, then end, NULL last, then updated_at), without the id."""
    rows = history.where(F.col(key) == F.lit(value))
    w = Window.orderBy(F.col("valid_from").asc_nulls_last(), F.col("valid_to").asc_nulls_last(),
                       F.col("updated_at").asc_nulls_last(), F.col("scd_id").asc_nulls_last())
    cols = [c for c in history.columns if c != "scd_id"]
    return rows.withColumn("position", F.row_number().over(w).cast("int")).select("position", *cols)


def history_faults(history: DataFrame, key: str, name: str) -> DataFrame:
    """Keys with more than one open version, and keys with versions that have no start."""
    per_key = history.groupBy(key).agg(
        F.count_if(F.col("valid_to").isNull()).alias("_open"),
        F.count_if(F.col("valid_from").isNull()).alias("_nostart"))
    entries = F.array(
        F.struct(F.lit("multiple_open_versions").alias("check_name"),
                 F.when(F.col("_open") > 1, F.col("_open")).alias("fault_rows")),
        F.struct(F.lit("missing_valid_from").alias("check_name"),
                 F.when(F.col("_nostart") > 0, F.col("_nostart")).alias("fault_rows")))
    return (per_key.where((F.col("_open") > 1) | (F.col("_nostart") > 0))
            .select(F.col(key).alias("key_value"), F.inline(entries))
            .where(F.col("fault_rows").isNotNull())
            .select(F.lit(name).alias("history"), "check_name", "key_value",
                    F.col("fault_rows").cast("bigint").alias("fault_rows")))


def version_summary(history: DataFrame, key: str) -> DataFrame:
    """Keys with several versions: count, first and latest start, open versions."""
    return (history.groupBy(key).agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("valid_from").alias("first_version_from"),
        F.max("valid_from").alias("latest_version_from"),
        F.count_if(F.col("valid_to").isNull()).alias("current_version_count"))
        .where(F.col("version_count") > 1))


def current_counts(snapshot: DataFrame, staged: DataFrame, entity: str) -> DataFrame:
    """Open versions beside the staged row count; they should agree."""
    open_n = snapshot.where(F.col("valid_to").isNull()).select(F.count(F.lit(1))).scalar()
    staged_n = staged.select(F.count(F.lit(1))).scalar()
    return (snapshot.sparkSession.range(1)
            .select(F.lit(entity).alias("entity"), open_n.alias("open_versions"), staged_n.alias("staged_rows"))
            .withColumn("agree", F.col("open_versions") == F.col("staged_rows")))


def hard_deleted(snapshot: DataFrame, staged: DataFrame, key: str, entity: str) -> DataFrame:
    """Keys with no open version that are absent from the staged state, closed at their last bound."""
    closed = (snapshot.groupBy(key).agg(F.count_if(F.col("valid_to").isNull()).alias("_open"),
                                        F.max("valid_to").alias("closed_at"))
              .where(F.col("_open") == 0))
    gone = closed.join(staged.select(key), key, "left_anti")
    return gone.select(F.lit(entity).alias("entity"), F.col(key).alias("key_value"), "closed_at")


def versions_as_of(dim: DataFrame, at: Column) -> DataFrame:
    """Each customer's dimension version in force at ``at`` (highest version number if several)."""
    inside = dim.where((F.col("valid_from") <= at) & (at < F.col("valid_to")))
    w = Window.partitionBy("customer_id").orderBy(F.col("customer_version_number").desc())
    return (inside.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("customer_id", "customer_version_number", "email", "city", "country", "customer_status"))


def _with_previous(dim: DataFrame, key: str, number: str, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(number)
    out = dim
    for c in cols:
        out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
    return out.withColumn("_prev_n", F.lag(number).over(w))


def price_changes(dim_product: DataFrame) -> DataFrame:
    """Every change of list price between consecutive product versions."""
    v = _with_previous(dim_product, "product_id", "product_version_number", ["unit_price"])
    changed = v.where((F.col("product_version_number") > 1)
                      & (F.col("_prev_n") == F.col("product_version_number") - 1)
                      & ~F.col("unit_price").eqNullSafe(F.col("_prev_unit_price")))
    ratio = F.when(F.col("_prev_unit_price") != 0,
                   ((F.col("unit_price") - F.col("_prev_unit_price")) / F.col("_prev_unit_price")).cast("double"))
    return changed.select("product_id", "product_version_number", F.col("valid_from").alias("changed_at"),
                          F.col("_prev_unit_price").alias("old_price"), F.col("unit_price").alias("new_price"),
                          ratio.alias("change_ratio"))


def status_transitions(dim_customer: DataFrame) -> DataFrame:
    """Customer status changes between consecutive versions, per month of the change."""
    v = _with_previous(dim_customer, "customer_id", "customer_version_number", ["customer_status"])
    changed = v.where((F.col("customer_version_number") > 1)
                      & (F.col("_prev_n") == F.col("customer_version_number") - 1)
                      & ~F.col("customer_status").eqNullSafe(F.col("_prev_customer_status")))
    return (changed.groupBy(F.trunc(F.to_date("valid_from"), "month").alias("month"),
                            F.col("_prev_customer_status").alias("from_status"),
                            F.col("customer_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def _month(col: str = "order_date") -> Column:
    return F.trunc(col, "month").alias("month")


def revenue_by_city(fct_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Monthly recognised revenue by the customer's city and country on the order day."""
    attrs = version_attributes(dim_customer, "customer_version_sk", {"city": "_city", "country": "_country"})
    rec = recognised(fct_orders).where(F.col("order_date").isNotNull())
    # Summed per version first, so few rows are joined.
    sums = rec.groupBy(_month(), "customer_version_sk").agg(F.count("order_id").alias("_orders"), F.sum("total_amount").alias("_revenue"))
    j = sums.join(attrs, sums["customer_version_sk"] == attrs["_sk"], "left")
    return (j.groupBy("month", F.coalesce("_country", F.lit(UNKNOWN)).alias("country"),
                      F.coalesce("_city", F.lit(UNKNOWN)).alias("city"))
            .agg(F.sum("_orders").alias("order_count"),
                 F.sum("_revenue").cast(WIDE_MONEY).alias("net_revenue")))


def category_margin(fct_order_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Monthly line revenue, estimated cost and gross margin per category at sale time."""
    attrs = version_attributes(dim_product, "product_version_sk", {"category": "_cat"})
    lines = recognised(fct_order_items).where(F.col("order_date").isNotNull()
                                              & F.col("product_version_sk").isNotNull())
    amounts = ("line_amount", "estimated_cost_amount", "estimated_gross_margin_amount")
    sums = lines.groupBy(_month(), "product_version_sk").agg(*[F.sum(c).alias(c) for c in amounts])
    j = sums.join(attrs, sums["product_version_sk"] == attrs["_sk"], "left")
    agg = j.groupBy("month", F.coalesce("_cat", F.lit(UNKNOWN)).alias("category")).agg(
        F.sum("line_amount").cast(WIDE_MONEY).alias("revenue"),
        F.sum("estimated_cost_amount").cast(WIDE_MONEY).alias("estimated_cost"),
        F.sum("estimated_gross_margin_amount").cast(WIDE_MONEY).alias("gross_margin"))
    ratio = F.when(F.col("revenue") != 0, (F.col("gross_margin") / F.col("revenue")).cast("double"))
    return agg.withColumn("margin_ratio", ratio)


def payment_mix(fct_orders: DataFrame) -> DataFrame:
    """Each payment method's share of recognised orders and revenue per month."""
    rec = recognised(fct_orders).where(F.col("order_date").isNotNull())
    agg = rec.groupBy(_month(), "payment_method").agg(
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").cast(WIDE_MONEY).alias("net_revenue"))
    month_total = F.sum("order_count").over(Window.partitionBy("month"))
    return agg.withColumn("order_share", (F.col("order_count") / month_total).cast("double"))


def fulfilment_times(stg_orders: DataFrame, cleaned_visible_orders: DataFrame) -> DataFrame:
    """Completed orders per month and hours from placing to the first completed record."""
    done = (cleaned_visible_orders.where((F.col("order_status") == "completed") & F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.min("updated_at").alias("_completed_at")))
    orders = stg_orders.where((F.col("order_status") == "completed") & F.col("order_timestamp").isNotNull())
    j = orders.join(done, "order_id").where(F.col("_completed_at").isNotNull())
    hours = hours_between(F.col("_completed_at"), F.col("order_timestamp"))
    return (j.withColumn("_h", hours).groupBy(_month())
            .agg(F.count(F.lit(1)).alias("completed_orders"),
                 F.avg("_h").cast("double").alias("avg_hours_to_complete"),
                 F.max("_h").cast("double").alias("max_hours_to_complete")))


def landing_latency(raw: DataFrame, dataset: str) -> DataFrame:
    """Per batch: rows, rows landed over a day after their update, rows updated after landing, max lag."""
    lag = hours_between(F.col("ingested_at"), F.col("updated_at"))
    return (raw.where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > 24).alias("late_rows"),
        F.count_if(F.col("updated_at") > F.col("ingested_at")).alias("future_rows"),
        F.max(lag).alias("max_lag_hours"))
        .select(F.lit(dataset).alias("dataset"), "batch_id", "rows", "late_rows", "future_rows", "max_lag_hours"))


def subtotal_reconciliation(stg_orders: DataFrame, stg_order_items: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Orders whose subtotal is NULL or differs from the sum of their lines by more than the tolerance."""
    lines = stg_order_items.groupBy("order_id").agg(
        F.sum("line_amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    j = stg_orders.select("order_id", "subtotal").join(lines, "order_id", "left")
    total = F.coalesce(F.col("_sum"), F.lit(0)).cast(WIDE_MONEY)
    out = j.select("order_id", "subtotal", total.alias("lines_total"),
                   F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("line_count"))
    out = out.withColumn("difference", (F.col("subtotal") - F.col("lines_total")).cast(WIDE_MONEY))
    return out.where(F.col("subtotal").isNull()
                     | (F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(3,2)")))


def order_status_moves(cleaned_orders: DataFrame) -> DataFrame:
    """Consecutive status changes of each order across its raw rows, counted per (from, to).

    Rows of an order are taken by updated_at, then ingested_at (NULL last), then
    status; a repeated status is not a change.  Counted with a lag over each
    order's rows, so no order's history is gathered into one value.
    """
    rows = cleaned_orders.where(F.col("order_id").isNotNull())
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at").asc_nulls_last(),
                                               F.col("ingested_at").asc_nulls_last(),
                                               F.col("order_status").asc_nulls_last())
    moves = (rows.select("order_id", "order_status", "updated_at", "ingested_at")
             .withColumn("_prev", F.lag("order_status").over(w))
             .withColumn("_i", F.row_number().over(w))
             .where((F.col("_i") > 1) & ~F.col("order_status").eqNullSafe(F.col("_prev"))))
    return moves.groupBy(F.col("_prev").alias("from_status"), F.col("order_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))


def change_history(dim: DataFrame, entity: Entity) -> DataFrame:
    """Every version of the keys that have several, with the tracked columns that differ from the version before.

    ``changed_columns`` is NULL for a key's first version and empty when nothing tracked differs.
    """
    number = f"{entity.key.removesuffix('_id')}_version_number"
    versions = Window.partitionBy(entity.key)
    before = F.lag(F.struct(*entity.tracked)).over(versions.orderBy(number))
    numbered = dim.select("*", before.alias("_before"), F.count(F.lit(1)).over(versions).alias("version_count"),
                          F.count_if(F.col("is_current")).over(versions).alias("current_version_count"))
    differ = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in entity.tracked])
    changed = F.when(F.col("_before").isNotNull(), F.array_join(F.array_compact(differ), ","))
    return numbered.where(F.col("version_count") > 1).select(
        entity.key, number, "version_count", "current_version_count", "valid_from", "valid_to", "is_current",
        *entity.tracked, changed.alias("changed_columns"))


def late_landing(stg_orders: DataFrame, daily_revenue: DataFrame, raw_orders: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per order day, the revenue of orders that landed only after the day was first built.

    A day is first built by the earliest succeeded run of a later day.  An order is late when none of
    its rows, of any succeeded batch or without one, was ingested before the run after that started.
    """
    ok = succeeded_runs(load_runs)
    # One value per landing run, looked up by every day of the mart.
    starts = ok.where(F.col("started_at").isNotNull()).select(F.sort_array(F.collect_list("started_at"))).scalar()
    after = F.filter("_starts", lambda start: start >= F.to_timestamp(F.date_add("order_date", 1)))
    days = daily_revenue.withColumn("_starts", starts).select("order_date", "order_count", "net_revenue", F.get(after, F.lit(0)).alias("first_built_at"),
                                F.get(after, F.lit(1)).alias("_next"))
    landed = raw_orders.join(F.broadcast(ok.select("batch_id").distinct()), "batch_id", "left_semi").select(*raw_orders.columns)
    landed = landed.unionByName(raw_orders.where(F.col("batch_id").isNull()))
    first = landed.groupBy(clean_text("order_id").alias("order_id")).agg(F.min("ingested_at").alias("_first"))
    orders = recognised(stg_orders).select("order_id", "order_date", "total_amount").join(first, "order_id", "left")
    orders = orders.join(F.broadcast(days.select("order_date", "_next").where(F.col("_next").isNotNull())), "order_date")
    late = orders.where(F.col("_first").isNull() | (F.col("_first") >= F.col("_next"))).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("late_order_count"),
        F.sum(F.coalesce("total_amount", F.lit(0).cast(MONEY))).cast(MONEY).alias("late_net_revenue"))
    # A NULL day has no first build, so it finds no late orders.
    return days.join(late, "order_date", "left").select(
        "order_date", "first_built_at", "order_count", "net_revenue",
        F.coalesce("late_order_count", F.lit(0)).cast("bigint").alias("late_order_count"),
        F.coalesce("late_net_revenue", F.lit(0)).cast(MONEY).alias("late_net_revenue"))


def bought_together(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Pairs of products in the same recognised order, with the orders that hold both and each."""
    baskets = (stg_order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
               .join(recognised(stg_orders).select("order_id"), "order_id", "left_semi").distinct())
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    other = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (baskets.withColumnRenamed("product_id", "product_a").join(other, "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")),
                           f"product_{side}")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b")


def payload_field_changes(raw: DataFrame, entity: Entity) -> DataFrame:
    """Fields that payloads have without a declared column ('added'), and declared ones they lack ('missing').

    Per field and change: the rows concerned and when the first and last of them were ingested.  Payloads
    that aren't JSON objects are ignored; a field whose value is null is there.
    """
    declared = F.array(*[F.lit(name) for name, _ in entity.raw_fields])
    # The key function alone also takes single quotes and text after the object.
    whole = F.col("raw_payload").rlike(r'(?s)^\s*\{\s*(".*)?\}\s*$')
    sent = F.json_object_keys(F.when(whole, F.col("raw_payload")))
    rows = raw.select("ingested_at", sent.alias("sent")).where(F.col("sent").isNotNull())

    def change(fields: Column, name: str) -> Column:
        return F.transform(fields, lambda field: F.struct(field.alias("field"), F.lit(name).alias("change")))

    changes = F.concat(change(F.array_except("sent", declared), "added"), change(F.array_except(declared, F.col("sent")), "missing"))
    return rows.select("ingested_at", F.inline(changes)).groupBy("field", "change").agg(
        F.count(F.lit(1)).alias("record_count"), F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at")
    ).select(F.lit(entity.name).alias("dataset"), "field", "change", "record_count", "first_ingested_at", "last_ingested_at")
