"""Declared schemas of the five raw retail tables.

A raw table may carry extra columns; every declared column must be present with the
declared type, or with a narrower whole-number type, which is widened when read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "money": DecimalType(7, 2),
    "rate": DecimalType(5, 2),
}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


STORE_SALES = _schema(
    "ss_sold_date_sk bigint, ss_sold_time_sk bigint, ss_item_sk bigint, ss_customer_sk bigint,"
    "ss_cdemo_sk bigint, ss_hdemo_sk bigint, ss_addr_sk bigint, ss_store_sk bigint,"
    "ss_promo_sk bigint, ss_ticket_number bigint, ss_quantity int, ss_wholesale_cost money,"
    "ss_list_price money, ss_sales_price money, ss_ext_discount_amt money,"
    "ss_ext_sales_price money, ss_ext_wholesale_cost money, ss_ext_list_price money,"
    "ss_ext_tax money, ss_coupon_amt money, ss_net_paid money, ss_net_paid_inc_tax money,"
    "ss_net_profit money"
)

STORE_CUSTOMER = _schema(
    "c_customer_sk bigint, c_customer_id string, c_current_cdemo_sk bigint,"
    "c_current_hdemo_sk bigint, c_current_addr_sk bigint, c_first_shipto_date_sk bigint,"
    "c_first_sales_date_sk bigint, c_salutation string, c_first_name string, c_last_name string,"
    "c_preferred_cust_flag string, c_birth_day int, c_birth_month int, c_birth_year int,"
    "c_birth_country string, c_login string, c_email_address string, c_last_review_date bigint"
)

ITEM = _schema(
    "i_item_sk bigint, i_item_id string, i_rec_start_date date, i_rec_end_date date,"
    "i_item_desc string, i_current_price money, i_wholesale_cost money, i_brand_id int,"
    "i_brand string, i_class_id int, i_class string, i_category_id int, i_category string,"
    "i_manufact_id int, i_manufact string, i_size string, i_formulation string, i_color string,"
    "i_units string, i_container string, i_manager_id int, i_product_name string"
)

STORE = _schema(
    "s_store_sk bigint, s_store_id string, s_rec_start_date date, s_rec_end_date date,"
    "s_closed_date_sk bigint, s_store_name string, s_number_employees int, s_floor_space int,"
    "s_hours string, s_manager string, s_market_id int, s_geography_class string,"
    "s_market_desc string, s_market_manager string, s_division_id int, s_division_name string,"
    "s_company_id int, s_company_name string, s_street_number string, s_street_name string,"
    "s_street_type string, s_suite_number string, s_city string, s_county string, s_state string,"
    "s_zip string, s_country string, s_gmt_offset rate, s_tax_percentage rate"
)

DATE_DIM = _schema(
    "d_date_sk bigint, d_date_id string, d_date date, d_month_seq int, d_week_seq int,"
    "d_quarter_seq int, d_year int, d_dow int, d_moy int, d_dom int, d_qoy int, d_fy_year int,"
    "d_fy_quarter_seq int, d_fy_week_seq int, d_day_name string, d_quarter_name string,"
    "d_holiday string, d_weekend string, d_following_holiday string, d_first_dom bigint,"
    "d_last_dom bigint, d_same_day_ly bigint, d_same_day_lq bigint, d_current_day string,"
    "d_current_week string, d_current_month string, d_current_quarter string,"
    "d_current_year string"
)

RAW_SCHEMAS: dict[str, StructType] = {
    "store_sales": STORE_SALES,
    "store_customer": STORE_CUSTOMER,
    "item": ITEM,
    "store": STORE,
    "date_dim": DATE_DIM,
}

# Names under which some source systems export a table.
OTHER_NAMES: dict[str, tuple[str, ...]] = {"store_customer": ("customer",)}
