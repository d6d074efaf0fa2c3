"""Small hand-built tables for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from ordermart.schemas import CUSTOMERS, LOAD_RUNS_SCHEMA, history_columns

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def raw_customer(cid, updated, ingested, batch, city="Oslo", status="active", email="a@x.example", name="Ann",
                 phone=None, country="NO"):
    return (cid, name, email, phone, city, country, status, ts("2024-01-01 00:00:00"),
            ts(updated) if updated else None, ts(ingested), batch, "shop_api", "{}")


def raw_customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS.raw_schema)


def history_rows(spark, rows):
    """rows: (customer_id, city, status, email, updated_at, scd_id, valid_from, valid_to)."""
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, T.TimestampType() if c in ("created_at", "updated_at", "ingested_at",
                                                                           "valid_from", "valid_to")
                                         else T.StringType(), True) for c in history_columns(CUSTOMERS)])
    out = []
    for cid, city, status, email, updated, sid, vf, vt in rows:
        out.append((cid, "Ann", email, None, city, "NO", status, ts("2024-01-01 00:00:00"), ts(updated),
                    ts(updated), sid, ts(vf) if vf else None, ts(vt) if vt else None))
    return spark.createDataFrame(out, schema)


def load_runs(spark, rows):
    """rows: (batch_id, load_mode, started_at, status)."""
    return spark.createDataFrame([(b, m, ts(s), ts(s), st) for b, m, s, st in rows], LOAD_RUNS_SCHEMA)
