"""Declarative descriptions of star schemas: retail sales and order lines.

Everything the warehouse job needs to know about its inputs and outputs lives
here: which raw table feeds which dimension, the fact column that points at it,
the derived dimensions, the measures of the daily aggregates and the windows of
the moving averages. The operators are generic and take these names as
parameters, so another star schema only needs another specification.
"""

from __future__ import annotations

from dataclasses import dataclass

# Label, key and date given to members the data does not describe.
UNKNOWN_LABEL = "UNKNOWN"
UNKNOWN_KEY = -1
UNKNOWN_DATE = "1990-01-01"


@dataclass(frozen=True)
class Dimension:
    """A raw dimension conformed to the fact keys that use it."""

    name: str            # short name used in reports ("customer", "item", ...)
    raw_table: str       # input table name
    key: str             # surrogate key column in the raw table
    fact_key: str        # fact column referencing it
    output_table: str    # conformed table written by the build
    audit_table: str     # unreferenced raw rows written by the build
    drop: tuple[str, ...] = ()


@dataclass(frozen=True)
class DerivedDimension:
    """Distinct values of one conformed-dimension attribute with generated keys."""

    source: str          # Dimension.name it is derived from
    attribute: str       # attribute column of the conformed dimension
    value_col: str       # value column of the derived table
    key_col: str         # generated key column of the derived table
    parent_key_col: str  # key column added to the conformed dimension
    fact_key_col: str    # key column added to the fact
    output_table: str


@dataclass(frozen=True)
class DailyAggregate:
    """One row per sale day and entity of the enriched fact."""

    entity: str                          # fact column grouped with the day
    distinct: tuple[str, ...]            # columns counted exactly
    output_table: str


@dataclass(frozen=True)
class StarSpec:
    """One fact with its dimensions; the defaults describe the retail star.

    The fact's day comes from a dimension named "date", or from a column of the fact
    itself, `own_day`. A star without `ma_output` has no moving averages.
    """

    fact_table: str = "store_sales"
    fact_output: str = "f_store_sales"
    date_col: str = "ss_d_date"
    own_day: str | None = None
    quantity_col: str = "ss_quantity"
    ticket_col: str = "ss_ticket_number"
    count_col: str = "ss_item_sk"
    fact_drop: tuple[str, ...] = (
        "ss_sold_time_sk", "ss_cdemo_sk", "ss_hdemo_sk", "ss_addr_sk", "ss_promo_sk",
    )
    dimensions: tuple[Dimension, ...] = (
        Dimension("customer", "store_customer", "c_customer_sk", "ss_customer_sk",
                  "d_customer", "d_customer_invalid",
                  drop=("c_current_cdemo_sk", "c_current_hdemo_sk", "c_current_addr_sk")),
        Dimension("date", "date_dim", "d_date_sk", "ss_sold_date_sk",
                  "d_date_dim", "d_date_dim_invalid"),
        Dimension("item", "item", "i_item_sk", "ss_item_sk", "d_item", "d_item_invalid"),
        Dimension("store", "store", "s_store_sk", "ss_store_sk", "d_store", "d_store_invalid"),
    )
    derived: tuple[DerivedDimension, ...] = (
        DerivedDimension("item", "i_category", "ic_category", "ic_category_sk",
                         "i_category_sk", "ss_item_category_sk", "d_item_category"),
        DerivedDimension("store", "s_city", "sc_city", "sc_city_sk",
                         "s_city_sk", "ss_store_city_sk", "d_store_city"),
        DerivedDimension("store", "s_country", "sc_country", "sc_country_sk",
                         "s_country_sk", "ss_store_country_sk", "d_store_country"),
    )
    # Twelve measures summed and averaged by every daily aggregate, in output order.
    measures: tuple[str, ...] = (
        "ss_item_sk", "ss_quantity", "ss_wholesale_cost", "ss_list_price", "ss_sales_price",
        "ss_ext_discount_amt", "ss_ext_list_price", "ss_ext_tax", "ss_coupon_amt",
        "ss_net_paid", "ss_net_paid_inc_tax", "ss_net_profit",
    )
    daily: tuple[DailyAggregate, ...] = (
        DailyAggregate("ss_store_sk", ("ss_item_sk", "ss_customer_sk", "ss_ticket_number"),
                       "a_store_sales_store_lvl"),
        DailyAggregate("ss_customer_sk", ("ss_item_sk", "ss_store_sk", "ss_ticket_number"),
                       "a_store_sales_customer_lvl"),
        DailyAggregate("ss_item_sk", ("ss_store_sk", "ss_customer_sk", "ss_ticket_number"),
                       "a_store_sales_item_lvl"),
    )
    # Moving averages: output column -> rows preceding the current one (frame is n + 1 rows).
    ma_entity: str = "ss_store_sk"
    ma_value: str = "avg_ss_quantity"
    ma_windows: tuple[tuple[str, int], ...] = (
        ("7d_ma_quantity", 7), ("1m_ma_quantity", 30), ("1q_ma_quantity", 90),
    )
    ma_output: str | None = "a_store_sales_store_quantity_ma"
    # Columns checked for uniqueness before the build: (table, column).
    key_checks: tuple[tuple[str, str], ...] = (
        ("store_customer", "c_customer_sk"),
        ("date_dim", "d_date_id"),
        ("date_dim", "d_date_sk"),
        ("item", "i_item_sk"),
        ("store", "s_store_sk"),
    )
    raw_tables: tuple[str, ...] = ("store_sales", "store_customer", "item", "store", "date_dim")

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)

    def daily_for(self, entity: str) -> DailyAggregate:
        for a in self.daily:
            if a.entity == entity:
                return a
        raise KeyError(entity)

    def derived_of(self, source: str) -> tuple[DerivedDimension, ...]:
        return tuple(d for d in self.derived if d.source == source)

    @property
    def fact_keys(self) -> list[str]:
        return [d.fact_key for d in self.dimensions]

    @property
    def warehouse_tables(self) -> list[str]:
        """The output tables in write order."""
        return ([d.output_table for d in self.dimensions]
                + [d.output_table for d in self.derived]
                + [self.fact_output]
                + [d.audit_table for d in self.dimensions]
                + [a.output_table for a in self.daily]
                + ([self.ma_output] if self.ma_output else []))

    @property
    def queryable_tables(self) -> list[str]:
        """The non-audit tables that reports and the catalog see."""
        audits = {d.audit_table for d in self.dimensions}
        return [t for t in self.warehouse_tables if t not in audits]


RETAIL = StarSpec()

# Order lines by the day they were shipped, with the parts and suppliers they name.
ORDERS = StarSpec(
    fact_table="lineitem",
    fact_output="f_order_lines",
    date_col="ship_date",
    own_day="l_shipdate",
    quantity_col="l_quantity",
    ticket_col="l_orderkey",
    count_col="l_orderkey",
    fact_drop=(),
    dimensions=(
        Dimension("part", "part", "p_partkey", "l_partkey", "d_part", "d_part_invalid"),
        Dimension("supplier", "supplier", "s_suppkey", "l_suppkey", "d_supplier", "d_supplier_invalid"),
    ),
    derived=(
        DerivedDimension("part", "p_brand", "pb_brand", "pb_brand_sk", "p_brand_sk", "l_part_brand_sk", "p_brand"),
    ),
    measures=("l_quantity", "l_extendedprice"),
    daily=(
        DailyAggregate("l_suppkey", ("l_partkey", "l_orderkey"), "a_order_lines_supplier_lvl"),
        DailyAggregate("l_partkey", ("l_suppkey", "l_orderkey"), "a_order_lines_part_lvl"),
    ),
    ma_output=None,
    key_checks=(("part", "p_partkey"), ("supplier", "s_suppkey")),
    raw_tables=("lineitem", "part", "supplier"),
)
