"""Properties: staging ignores row order and exact repeats; daily and per-customer revenue agree."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermart.plans import marts
from ordermart.plans.staging import stage_customers
from tests.builders import raw_customer, raw_customers

# Generated customer rows are made up: a few keys with padding, times and cities drawn at random.
KEYS = st.sampled_from(["C1", " C1", "C2", "C2 ", "C3", "  "])
TIMES = st.sampled_from([None, "2024-01-01 00:00:00", "2024-01-02 00:00:00", "2024-01-03 00:00:00"])
CITIES = st.sampled_from(["Oslo", "Rome", None, " "])
ROWS = st.lists(st.tuples(KEYS, TIMES, st.sampled_from(["2024-02-01 00:00:00", "2024-02-02 00:00:00"]), CITIES),
                min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, seed=st.integers(0, 1000))
def test_staging_ignores_order_and_repeats(spark, rows, seed):
    import random
    built = [raw_customer(k, u, i, "b1", city=c) for k, u, i, c in rows]
    shuffled = built[:]
    random.Random(seed).shuffle(shuffled)
    once = sorted(stage_customers(raw_customers(spark, built)).collect())
    again = sorted(stage_customers(raw_customers(spark, shuffled + built[: len(built) // 2])).collect())
    assert once == again
    assert len({r["customer_id"] for r in once}) == len(once)


def test_daily_and_customer_revenue_have_the_same_total(spark):
    from tests.conftest import data_dir
    from ordermart.jobs.common import models
    m = models(spark, f"{data_dir()}/sf0.001")
    daily = marts.daily_revenue(m.fct_orders_table).agg({"net_revenue": "sum"}).first()[0] or Decimal(0)
    per_customer = marts.retention(m.fct_orders_table).agg({"total_revenue": "sum"}).first()[0] or Decimal(0)
    assert daily == per_customer
