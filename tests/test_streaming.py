"""Stream results checked against a batch-by-batch brute force in Python."""

import datetime as dt
import random


from emporium.streaming.customers import customers_with_geo
from emporium.streaming.orders import dedup_within_watermark, hourly_order_counts

SCHEMA = "order_id string, order_purchase_timestamp timestamp, ingest_time timestamp"


def made_up_orders(seed=7, n=300):
    # Made-up order rows: repeats, late rows, NULL ids and times, several per batch.
    rnd = random.Random(seed)
    base = dt.datetime(2018, 1, 1)
    rows = []
    for _ in range(n):
        batch = rnd.randrange(30)
        landed = base + dt.timedelta(hours=12 * batch)
        ts = landed - dt.timedelta(hours=rnd.choice([1, 5, 30, 60, 200, 500]))
        oid = rnd.choice([None] + [f"o{i}" for i in range(40)])
        rows.append((oid, None if rnd.random() < 0.05 else ts, landed))
    return rows


def batches(rows):
    for t in sorted({r[2] for r in rows}):
        yield t, [r for r in rows if r[2] == t]


def brute_hourly(rows, delay):
    counted, seen, max_ts = {}, set(), None
    for _t, batch in batches(rows):
        wm = None if max_ts is None else max_ts - delay
        for oid, ts, _l in sorted(batch, key=lambda r: (r[0] or "", r[1] or dt.datetime.min)):
            if oid is None or ts is None or (wm is not None and ts < wm) or oid in seen:
                continue
            seen.add(oid)
            h = ts.replace(minute=0, second=0, microsecond=0)
            counted[h] = counted.get(h, 0) + 1
        stamps = [r[1] for r in batch if r[1] is not None]
        if stamps:
            max_ts = max(stamps + ([max_ts] if max_ts else []))
    return {(h, h + dt.timedelta(hours=1), n) for h, n in counted.items()}


def brute_dedup(rows, delay):
    out, emitted, max_ts = [], {}, None
    for _t, batch in batches(rows):
        wm = None if max_ts is None else max_ts - delay
        valid = [r for r in batch if r[0] is not None and r[1] is not None]
        for oid in sorted({r[0] for r in valid}):
            row = min(r for r in valid if r[0] == oid)
            prev = emitted.get(oid)
            if prev is not None and wm is not None and prev >= wm:
                continue
            out.append(row)
            emitted[oid] = row[1] if prev is None else max(prev, row[1])
        stamps = [r[1] for r in batch if r[1] is not None]
        if stamps:
            max_ts = max(stamps + ([max_ts] if max_ts else []))
    return sorted(out)


def test_hourly_counts_match_brute_force(spark):
    rows = made_up_orders()
    got = {tuple(r) for r in hourly_order_counts(spark.createDataFrame(rows, SCHEMA), 2).collect()}
    assert got == brute_hourly(rows, dt.timedelta(days=2))


def test_dedup_within_watermark_matches_brute_force(spark):
    rows = made_up_orders(seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in dedup_within_watermark(
        df, ["order_id", "order_purchase_timestamp", "ingest_time"], 7).collect())
    assert got == brute_dedup(rows, dt.timedelta(days=7))


def test_stream_plan_runs_on_a_memory_sink(spark, scratch):
    from emporium.streaming.orders import hourly_order_counts_stream
    rows = made_up_orders(seed=3)
    src = f"{scratch}/orders"
    spark.createDataFrame(rows, SCHEMA).write.parquet(src)
    stream = spark.readStream.schema(SCHEMA).parquet(src)
    q = (hourly_order_counts_stream(stream).writeStream.format("memory").queryName("hourly")
         .outputMode("append").option("checkpointLocation", f"{scratch}/ckpt").start())
    q.processAllAvailable()
    q.stop()
    assert spark.table("hourly").columns == ["window_start", "window_end", "orders"]


def test_geo_match_within_a_year(spark):
    d = dt.datetime
    cust = spark.createDataFrame([
        ("c1", "u1", "01001", "x", "S", d(2018, 1, 1)),
        ("c2", "u2", "01001", "x", "S", d(2020, 1, 1)),
        ("c3", None, "01001", "x", "S", d(2018, 1, 1)),
        ("c4", "u4", "99999", "x", "S", d(2018, 1, 1)),
    ], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
       "customer_city string, customer_state string, ingest_time timestamp")
    geo = spark.createDataFrame([("01001", d(2017, 6, 1)), ("01001", d(2017, 7, 1))],
                                "geolocation_zip_code_prefix string, ingest_time timestamp")
    got = {r.customer_id: r.geolocation_sk for r in customers_with_geo(cust, geo).collect()}
    assert got == {"c1": 5805837654845598891, "c2": None, "c4": None}


def test_state_of_earlier_batches_is_not_broadcast(spark, capsys):
    columns = ["order_id", "order_purchase_timestamp", "ingest_time"]
    time = lambda day: f"timestamp'2018-01-{day:02d} 00:00:00'"
    batch = spark.sql(f"SELECT * FROM VALUES ('a', {time(9)}, {time(10)}), ('b', {time(9)}, {time(10)}) AS t({', '.join(columns)})")
    marks = spark.sql(f"SELECT {time(10)} AS ingest_time, {time(2)} AS _wm")
    prior = spark.range(1).selectExpr("char(97 + id) AS order_id", f"{time(8)} AS last_emitted")
    emitted = dedup_within_watermark(batch, columns, marks=marks, prior=prior)
    assert [r.order_id for r in emitted.collect()] == ["b"]
    emitted.explain()
    assert "SortMergeJoin [order_id#" in capsys.readouterr().out
