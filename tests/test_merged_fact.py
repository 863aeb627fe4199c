"""The closed-form merged item fact equals a run-by-run replay in plain Python
of the merges it stands for, over the smallest landed tables."""

from emporium import feeds
from emporium.plans.merged import merged_fct_items
from emporium.sources.landed import landed_typed


def _key(row):
    return tuple((0,) if v is None else (1, v) for v in row)


def _greatest(rows):
    return max(rows, key=_key)


def replay(spark, base):
    def rows(feed):
        df = landed_typed(spark, base, feed)
        return [tuple(r) for r in df.select(*feed.names, "ingest_time").collect()]

    items, orders, products = rows(feeds.ORDER_ITEMS), rows(feeds.ORDERS), rows(feeds.PRODUCTS)
    customers, sellers, payments = rows(feeds.CUSTOMERS), rows(feeds.SELLERS), rows(feeds.PAYMENTS)
    times = sorted({r[-1] for rs in (items, orders, products, customers, sellers, payments) for r in rs})
    dim_orders, dim_products, cust, sell, paid, fact = {}, {}, {}, {}, set(), {}
    sk = {"order": 0, "product": 0, "customer": 0, "seller": 0, "item": 0}

    def per_key(rs, t, key_idx):
        out = {}
        for r in rs:
            if r[-1] == t and all(r[i] is not None for i in key_idx):
                out.setdefault(tuple(r[i] for i in key_idx), []).append(r[:-1])
        return {k: _greatest(v) for k, v in out.items()}

    def scd(store, src, name, city_idx, state_idx):
        new = []
        for k in sorted(src):
            r = src[k]
            cur = store.get(k)
            if cur is None or (cur[1], cur[2]) != (r[city_idx], r[state_idx]):
                new.append(k)
        for k in new:
            sk[name] += 1
            store[k] = (sk[name], src[k][city_idx], src[k][state_idx])

    for t in times:
        src = per_key(orders, t, [0])
        for k in sorted(k for (k,) in src if k not in dim_orders):
            sk["order"] += 1
            dim_orders[k] = {"sk": sk["order"], "customer_id": src[(k,)][1], "purchase": src[(k,)][3]}
        for (k,), r in src.items():
            dim_orders[k]["purchase"] = r[3]
        src = per_key(products, t, [0])
        for k in sorted(k for (k,) in src if k not in dim_products):
            sk["product"] += 1
            dim_products[k] = sk["product"]
        scd(cust, {k[0]: v for k, v in per_key([r for r in customers if r[1] is not None], t, [0]).items()},
            "customer", 3, 4)
        scd(sell, {k[0]: v for k, v in per_key(sellers, t, [0]).items()}, "seller", 2, 3)
        paid |= {r[0] for r in payments if r[-1] == t and r[0] is not None}
        landed = {}
        for r in items:
            if r[-1] <= t and r[0] is not None and r[1] is not None:
                landed.setdefault((r[0], r[1]), []).append(r[:-1])
        source = {}
        for (oid, item_id), rs in landed.items():
            r = _greatest(rs)
            o = dim_orders.get(oid)
            if (o is None or r[2] not in dim_products or o["customer_id"] not in cust
                    or r[3] not in sell or oid not in paid):
                continue
            source[(o["sk"], item_id)] = (r, o)
        for key in sorted(k for k in source if k not in fact):
            r, o = source[key]
            sk["item"] += 1
            fact[key] = [sk["item"], key[0], key[1], dim_products[r[2]], cust[o["customer_id"]][0],
                         sell[r[3]][0], r[5], r[6], o["purchase"]]
        for key, (r, _o) in source.items():
            fact[key][6], fact[key][7] = r[5], r[6]
    return sorted(tuple(v) for v in fact.values())


def test_closed_form_equals_replay(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = sorted(tuple(r) for r in merged_fct_items(spark, base).collect())
    assert got == replay(spark, base)
