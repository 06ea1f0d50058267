"""A hand-checkable set of raw tables, small enough to work out by hand.

The calendar holds keys 1 to 5 for 2000-01-01 to 2000-01-05 and lacks the
1990-01-01 sentinel. Names are made up for the test.
"""

from __future__ import annotations

import datetime
import os

from starloom.sources.schemas import RAW_SCHEMAS


def _rows(schema, records, columns):
    out = []
    for rec in records:
        values = dict(zip(columns, rec))
        out.append(tuple(values.get(f.name) for f in schema.fields))
    return out


def write_fixture(spark, folder: str, sales=None, customers=None, items=None, stores=None,
                  calendar=None) -> str:
    sales = sales if sales is not None else [
        (1, 10, 1, 100, 1, 4), (1, 11, 1, 100, 1, None), (3, 10, 2, 100, 2, 6),
        (4, 99, None, 100, 3, 1), (None, 10, 9, None, 4, 5), (2, 10, 1, None, 5, 3)]
    customers = customers if customers is not None else [
        (1, "C1", "Ann", "Lee"), (2, "C2", "Bo", None), (3, "C3", "Cy", "Fox")]
    items = items if items is not None else [
        (10, "I10", "bolt", "Tools"), (11, "I11", None, None), (12, "I12", "nut", "Tools")]
    stores = stores if stores is not None else [
        (100, "S100", "North", "Oslo", "NO"), (101, "S101", "South", "Rome", "IT")]
    calendar = calendar if calendar is not None else [
        (k, f"D{k}", datetime.date(2000, 1, k)) for k in range(1, 6)]
    tables = {
        "store_sales": _rows(RAW_SCHEMAS["store_sales"], sales,
                             ["ss_sold_date_sk", "ss_item_sk", "ss_customer_sk", "ss_store_sk",
                              "ss_ticket_number", "ss_quantity"]),
        "store_customer": _rows(RAW_SCHEMAS["store_customer"], customers,
                                ["c_customer_sk", "c_customer_id", "c_first_name",
                                 "c_last_name"]),
        "item": _rows(RAW_SCHEMAS["item"], items,
                      ["i_item_sk", "i_item_id", "i_product_name", "i_category"]),
        "store": _rows(RAW_SCHEMAS["store"], stores,
                       ["s_store_sk", "s_store_id", "s_store_name", "s_city", "s_country"]),
        "date_dim": _rows(RAW_SCHEMAS["date_dim"], calendar, ["d_date_sk", "d_date_id", "d_date"]),
    }
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        (spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/{name}"))
    return folder
