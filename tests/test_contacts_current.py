"""The contact book gives the same contacts for any order and split of deliveries."""

import random

from compare import normalized, spark_rows
from emporium.feeds import CONTACT_PAGES, read_table
from emporium.plans.contacts import ContactBook, cleaned_contacts, contacts_current


def expected(pages):
    """Plain recount: the greatest (updatedAt, landing, record) per contact id."""
    least_null = lambda v: (v is not None, v if v is not None else 0)
    best = {}
    for page in pages:
        for r in page.results or []:
            if r is None or r.id is None:
                continue
            p = r.properties
            raw = (r.id, r.archived, r.createdAt, r.updatedAt, r.url,
                   *([None] * 6 if p is None else [p[c] for c in (
                       "firstname", "lastname", "email", "createdate", "lastmodifieddate", "hs_object_id")]))
            rank = (least_null(r.updatedAt), least_null(page.landed_at), [least_null(v) for v in raw])
            if r.id not in best or rank > best[r.id][0]:
                best[r.id] = (rank, raw)
    text = lambda v: (v or "").strip(" ") or None
    lower = lambda v: v and v.lower()
    return [(*raw[:5], text(raw[5]), text(raw[6]), lower(text(raw[7]))) for _, raw in best.values()]


def test_matches_recount(spark, data_root):
    for size in ("odd", "sf0.001"):
        base = f"{data_root}/{size}"
        want = expected(read_table(spark, base, CONTACT_PAGES).collect())
        assert want
        assert normalized(spark_rows(contacts_current(spark, base))) == normalized(want)


def test_any_order_and_repeats_give_the_same_contacts(spark, data_root, scratch):
    pages = read_table(spark, f"{data_root}/odd", CONTACT_PAGES)
    rows = pages.collect()
    random.Random(4).shuffle(rows)
    book = ContactBook(spark, f"{scratch}/contacts")
    deliveries = [spark.createDataFrame(rows[i::3], pages.schema) for i in range(3)]
    for number, delivery in enumerate(deliveries):
        book.merge(delivery, number)
    book.merge(deliveries[2], 2)  # replayed after a failure
    book.merge(deliveries[0], 3)  # landed again
    assert normalized(spark_rows(cleaned_contacts(book.records()))) == normalized(expected(rows))
