"""Closed-form merged dimensions against plain-Python replays of one merge
per landing time over the smallest landed tables."""

from emporium import feeds
from emporium.plans import merged
from emporium.sources.landed import landed_typed


def _key(row):
    return tuple((0,) if v is None else (1, v) for v in row)


def _runs(spark, base, feed, key_idx):
    rows = [tuple(r) for r in landed_typed(spark, base, feed).select(*feed.names, "ingest_time").collect()]
    rows = [r for r in rows if r[key_idx[0]] is not None]
    for t in sorted({r[-1] for r in rows}):
        groups = {}
        for r in rows:
            if r[-1] == t:
                groups.setdefault(tuple(r[i] for i in key_idx), []).append(r[:-1])
        yield t, {k: max(v, key=_key) for k, v in groups.items()}


def test_payments_replay(spark, data_root):
    base = f"{data_root}/sf0.001"
    table, sk = [], 0
    index = {}
    for _t, src in _runs(spark, base, feeds.PAYMENTS, [0, 1]):
        new = []
        for k, r in src.items():
            if k[1] is not None and k in index:
                table[index[k]][3:] = list(r[2:])
            else:
                new.append(k)
        for k in sorted(new, key=lambda k: (k[0], k[1] is None, k[1] or 0)):
            sk += 1
            if k[1] is not None:
                index[k] = len(table)
            table.append([sk, *src[k]])
    got = sorted(tuple(r) for r in merged.merged_dim_payments(spark, base).collect())
    assert got == sorted(tuple(r) for r in table)
