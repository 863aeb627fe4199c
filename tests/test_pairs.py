"""Product pairs: sharing out large orders equals brute-force pair counting."""

import itertools
import random
from collections import Counter

from emporium.plans.marts import product_pairs


def brute(rows):
    baskets = {}
    for o, p in rows:
        if p is not None:
            baskets.setdefault(o, set()).add(p)
    c = Counter(pair for ps in baskets.values() for pair in itertools.combinations(sorted(ps), 2))
    return {(a, b, n) for (a, b), n in c.items() if n >= 2}


def test_pairs_match_brute_force_with_heavy_orders(spark):
    # Made-up baskets: two very large orders, many small ones, repeats and NULLs.
    rnd = random.Random(5)
    rows = [(f"o{i}", rnd.choice([None] + [f"p{j}" for j in range(30)]))
            for i in range(200) for _ in range(rnd.randint(1, 4))]
    rows += [("big1", f"p{j}") for j in range(25)] + [("big2", f"p{j}") for j in range(10, 40)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    for size in (3, 64):
        got = {tuple(r) for r in product_pairs(df, block=size).collect()}
        assert got == brute(rows)
