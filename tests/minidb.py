"""Build a small operational database in a temporary folder from hand-written rows."""

from __future__ import annotations

import os

SCHEMAS = {
    "app_user": "id long, postalcode_id long, name string, surname string, email string, phone string, locale string, "
                "email_subscribed int, email_verified int, date_joined long, date_registered long, last_access long",
    "cash_order": "id long, user_id long, delivery_price decimal(18,2), delivery_price_discount decimal(18,2), "
                  "device_method string, currency string, finish_datetime long",
    "cart": "id long, cash_order_id long, shop_id long, delivery_postalcode_id long, shopper_timeslot_id long, "
            "status string, total_price decimal(18,2), shopper_total_price decimal(18,2), "
            "total_price_discount decimal(18,2), num_products int, num_products_taken int, date_started long, "
            "last_update long, date_delivered long, expected_delivering_time long, coupon_ids array<long>, "
            "problem_types array<string>, reassignments array<struct<previous_shopper_timeslot_id: long, "
            "new_shopper_timeslot_id: long>>",
    "cart_product": "id long, cart_id long, product_shop_id long, total_price decimal(18,2), quantity int, "
                    "date_changed long, incident_ids array<long>",
    "product_listing": "id long, product_id long, shop_id long, name string, picture string",
    "coupon": "id long, user_id long, code string, type string, pending decimal(18,2), currency string",
    "shopper_bill": "id long, cart_id long, shopper_id long, rating int, date long",
    "shopper_timeslot": "id long, shopper_id long, start_datetime long, finish_datetime long",
    "postcode": "id long, value string, city string, country string, area_name string",
    "shop": "id long, company_id long, company_name string, is_active int, postalcode_ids array<long>",
    "api_page": "file_path string, landed_at timestamp, length long, body string",
    "report_file": "file_path string, landed_at timestamp, length long, content string",
    "applicant_file": "file_path string, landed_at timestamp, length long, content string",
}

DEFAULTS = {
    "cart": {"coupon_ids": [], "problem_types": [], "reassignments": []},
    "cart_product": {"incident_ids": []},
    "shop": {"postalcode_ids": []},
}


def make_db(spark, folder: str, **tables) -> str:
    """Write each table given as a list of dicts (missing columns null or their default); every
    other table is written empty."""
    from decimal import Decimal

    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, [])
        cols = [c.strip().split(" ")[0] for c in _split(ddl)]
        data = []
        for r in rows:
            full = dict(DEFAULTS.get(name, {}))
            full.update(r)
            vals = []
            for c in cols:
                v = full.get(c)
                if isinstance(v, (int, float)) and c in ("delivery_price", "delivery_price_discount", "total_price",
                                                          "shopper_total_price", "total_price_discount", "pending"):
                    v = Decimal(str(v))
                vals.append(v)
            data.append(tuple(vals))
        spark.createDataFrame(data, ddl).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _split(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out
