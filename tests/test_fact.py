"""The order item fact against an independent DuckDB statement of it, with
the surrogate keys computed from their inputs (XXH64, seed 42)."""

from pathlib import Path

import pytest
import xxhash

from compare import duckdb_rows, normalized, spark_rows
from emporium.plans.gold import LandedWarehouse

SQL_DIR = Path(__file__).resolve().parents[1] / "emporium" / "plans" / "sql"
SQL = (SQL_DIR / "fct_order_items_version_inputs.sql").read_text()


def version_key(key, start):
    digest = xxhash.xxh64((key + start.strftime("%Y-%m-%d %H:%M:%S")).encode("utf-8"), seed=42)
    value = digest.intdigest()
    return value - (1 << 64) if value >= 1 << 63 else value


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_fact_matches_statement(spark, data_root, size):
    base = f"{data_root}/{size}"
    _names, rows = duckdb_rows(base, SQL)
    want = [(version_key(r[0], r[1]), version_key(r[2], r[3]), *r[4:]) for r in rows]
    got = spark_rows(LandedWarehouse(spark, base).fact())
    assert normalized(got) == normalized(want)


def zip_key(zip_text):
    value = xxhash.xxh64(zip_text.encode("utf-8"), seed=42).intdigest()
    return value - (1 << 64) if value >= 1 << 63 else value


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,builder", [("dim_customers_history", "customer_dim"),
                                          ("dim_sellers_history", "seller_dim")])
def test_history_matches_statement(spark, data_root, size, name, builder):
    base = f"{data_root}/{size}"
    sql = (SQL_DIR / f"{name}.sql").read_text()
    _names, rows = duckdb_rows(base, sql)
    geo_at = _names.index("geo")
    zip_at = 2 if name.startswith("dim_customers") else 1
    want = [(*r[:geo_at], zip_key(r[zip_at]) if r[geo_at] else None, *r[geo_at + 1:]) for r in rows]
    got = spark_rows(getattr(LandedWarehouse(spark, base), builder)())
    assert normalized(got) == normalized(want)
