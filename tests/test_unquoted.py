"""Files that quote nothing: fields bind by position and no text is lost."""

import datetime as dt
import json
import os
from decimal import Decimal

from emporium.feeds import ORDER_ITEMS
from emporium.plans.bronze import load_unquoted, read_bronze

HEADER = ",".join(ORDER_ITEMS.names)


def test_surplus_fields_are_rescued(spark, scratch):
    folder = f"{scratch}/landing/{ORDER_ITEMS.folder}"
    os.makedirs(folder)
    # Made-up records: one regular, one with a comma in its price, one empty, one short.
    lines = ["o1,1,p1,s1,2018-01-02 03:04:05,12.50,3.00", "o2,1,p2,s2,2018-01-02 03:04:05,12,50,x,,7",
             ",,,,,,", "o3,two"]
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as file:
        file.write("\n".join([HEADER, *lines]) + "\n")
    for _ in range(2):  # the second run finds nothing new
        load_unquoted(spark, f"{scratch}/landing", ORDER_ITEMS, f"{scratch}/table", f"{scratch}/checkpoint")
    rows = {r.order_id: r for r in read_bronze(spark, f"{scratch}/table").collect()}
    assert rows.keys() == {"o1", "o2", "o3", None}
    assert read_bronze(spark, f"{scratch}/table").count() == 4
    assert rows["o1"].price == Decimal("12.50") and rows["o1"]._rescued_data is None
    assert rows["o1"].shipping_limit_date == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert (rows["o2"].price, rows["o2"].freight_value) == (Decimal("12.00"), Decimal("50.00"))
    assert rows["o2"]._rescued_data == '{"_c7":"x","_c8":"","_c9":"7"}'
    assert rows[None]._rescued_data is None
    assert json.loads(rows["o3"]._rescued_data) == {"order_item_id": "two"}
