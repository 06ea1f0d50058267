"""Reference SQL stating what each deterministic job returns.

The statements are plain SQL over the five raw tables registered as views under
their own names (store_sales, store_customer, item, store, date_dim). They are
written for DuckDB and serve as an independent statement of each job's result:
the tests run both and compare. They are generated from the declared schemas so
that the fill rules are stated once. Jobs whose result is an estimate (approx
distinct counts) or that only make sense as writes have no entry here.
"""

from __future__ import annotations

from .sources.schemas import RAW_SCHEMAS
from .spec import RETAIL

_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "date": "DATE"}


def _sql_type(dt) -> str:
    s = dt.simpleString()
    return _SQL_TYPES.get(s, s.upper())


def _fill(col: str, dt, key: bool = False, source: str | None = None) -> str:
    """SQL for a filled column: keys -1, numbers 0, text 'UNKNOWN', dates 1990-01-01."""
    ref = f"{source}.{col}" if source else col
    s = dt.simpleString()
    if key:
        default = "-1"
    elif s in ("bigint", "int") or s.startswith("decimal"):
        default = "0"
    elif s == "string":
        default = "'UNKNOWN'"
    elif s == "date":
        default = "DATE '1990-01-01'"
    else:
        return f"{ref} AS {col}"
    return f"CAST(coalesce({ref}, {default}) AS {_sql_type(dt)}) AS {col}"


_FACT = RAW_SCHEMAS["store_sales"]
_FACT_KEYS = set(RETAIL.fact_keys)

FILLED_FACT_SQL = "SELECT " + ", ".join(
    _fill(f.name, f.dataType, f.name in _FACT_KEYS) for f in _FACT.fields) + " FROM store_sales"

_BASE_COLS = [f.name for f in _FACT.fields if f.name not in RETAIL.fact_drop]

# The filled fact with its sale date (sentinel when the key is not in the calendar).
DATED_FACT_SQL = f"""
SELECT {', '.join('f.' + c for c in _BASE_COLS)},
       CAST(coalesce(d.d_date, DATE '1990-01-01') AS DATE) AS ss_d_date
FROM ({FILLED_FACT_SQL}) f
LEFT JOIN (SELECT d_date_sk, min(d_date) AS d_date FROM date_dim GROUP BY d_date_sk) d
  ON d.d_date_sk = f.ss_sold_date_sk
"""


def _conformed_sql(dim_name: str) -> str:
    d = RETAIL.dimension(dim_name)
    schema = RAW_SCHEMAS[d.raw_table]
    cols = [f"k.{d.key}"] + [_fill(f.name, f.dataType, source="r") for f in schema.fields
                            if f.name != d.key and f.name not in d.drop]
    return f"""
SELECT {', '.join(cols)}
FROM (SELECT DISTINCT {d.fact_key} AS {d.key} FROM ({FILLED_FACT_SQL}) ff) k
LEFT JOIN {d.raw_table} r ON r.{d.key} = k.{d.key}
"""


def _value_keys_sql(table: str) -> str:
    """Keys of every filled value of the attribute in the raw dimension."""
    dd = next(x for x in RETAIL.derived if x.output_table == table)
    raw = RETAIL.dimension(dd.source).raw_table
    return f"""
SELECT v, CAST(row_number() OVER (ORDER BY md5(v), v) - 1 AS BIGINT) AS k
FROM (SELECT DISTINCT coalesce({dd.attribute}, 'UNKNOWN') AS v FROM {raw}) r
WHERE v <> 'UNKNOWN'
"""


def _derived_sql(table: str) -> str:
    dd = next(x for x in RETAIL.derived if x.output_table == table)
    return f"""
SELECT p.v AS {dd.value_col}, CAST(coalesce(kk.k, -1) AS BIGINT) AS {dd.key_col}
FROM (SELECT DISTINCT {dd.attribute} AS v FROM ({_conformed_sql(dd.source)}) c) p
LEFT JOIN ({_value_keys_sql(table)}) kk ON kk.v = p.v
"""


def _dimension_sql(dim_name: str) -> str:
    """Conformed dimension with derived keys; derived attributes lead, keys trail."""
    d = RETAIL.dimension(dim_name)
    schema = RAW_SCHEMAS[d.raw_table]
    derived = RETAIL.derived_of(dim_name)
    attrs = [dd.attribute for dd in derived]
    lead = list(reversed(attrs))
    rest = [d.key] + [f.name for f in schema.fields
                      if f.name != d.key and f.name not in d.drop and f.name not in attrs]
    joins = []
    keys = []
    for i, dd in enumerate(derived):
        joins.append(f"LEFT JOIN ({_derived_sql(dd.output_table)}) g{i} "
                     f"ON g{i}.{dd.value_col} = c.{dd.attribute}")
        keys.append(f"CAST(coalesce(g{i}.{dd.key_col}, -1) AS BIGINT) AS {dd.parent_key_col}")
    cols = [f"c.{c}" for c in lead + rest] + keys
    return f"SELECT {', '.join(cols)} FROM ({_conformed_sql(dim_name)}) c " + " ".join(joins)


def _audit_sql(dim_name: str) -> str:
    d = RETAIL.dimension(dim_name)
    return f"""
SELECT r.* FROM {d.raw_table} r
WHERE NOT EXISTS (SELECT 1 FROM ({FILLED_FACT_SQL}) f WHERE f.{d.fact_key} = r.{d.key})
"""


def _fact_sql() -> str:
    item_sql = _dimension_sql("item")
    store_sql = _dimension_sql("store")
    lead = ["ss_store_sk", "ss_item_sk", "ss_sold_date_sk"]
    rest = [c for c in _BASE_COLS if c not in lead]
    return f"""
SELECT {', '.join('f.' + c for c in lead + rest)}, f.ss_d_date,
       CAST(coalesce(i.k1, -1) AS BIGINT) AS ss_item_category_sk,
       CAST(coalesce(s.k1, -1) AS BIGINT) AS ss_store_city_sk,
       CAST(coalesce(s.k2, -1) AS BIGINT) AS ss_store_country_sk
FROM ({DATED_FACT_SQL}) f
LEFT JOIN (SELECT i_item_sk, min(i_category_sk) AS k1 FROM ({item_sql}) x GROUP BY 1) i
  ON i.i_item_sk = f.ss_item_sk
LEFT JOIN (SELECT s_store_sk, min(s_city_sk) AS k1, min(s_country_sk) AS k2
           FROM ({store_sql}) y GROUP BY 1) s
  ON s.s_store_sk = f.ss_store_sk
"""


def _avg_decimal(col: str) -> str:
    """Exact mean rounded half away from zero to 6 places, in integer arithmetic."""
    cents = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = "CAST(count(*) AS HUGEINT)"
    millionths = f"(sign({cents}) * ((abs({cents}) * 20000 + {n}) // (2 * {n})))"
    return (f"CAST(CAST({millionths} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) "
            f"AS DECIMAL(11,6))")


def _daily_sql(entity: str, source: str | None = None) -> str:
    a = RETAIL.daily_for(entity)
    cols = [f"CAST(count({RETAIL.count_col}) AS BIGINT) AS count_{RETAIL.count_col}"]
    cols += [f"CAST(count(DISTINCT {c}) AS BIGINT) AS cnt_dist_{c}" for c in a.distinct]
    types = {f.name: f.dataType.simpleString() for f in _FACT.fields}
    for m in RETAIL.measures:
        t = "BIGINT" if types[m] in ("bigint", "int") else "DECIMAL(17,2)"
        cols.append(f"CAST(sum({m}) AS {t}) AS sum_{m}")
    for m in RETAIL.measures:
        if types[m] in ("bigint", "int"):
            cols.append(f"CAST(avg({m}) AS DOUBLE) AS avg_{m}")
        else:
            cols.append(f"{_avg_decimal(m)} AS avg_{m}")
    return (f"SELECT ss_d_date, {entity}, {', '.join(cols)} "
            f"FROM ({source or DATED_FACT_SQL}) f GROUP BY ss_d_date, {entity}")


def _daily_mean_sql(source: str) -> str:
    return (f"SELECT ss_d_date, ss_store_sk, avg(ss_quantity) AS avg_ss_quantity "
            f"FROM ({source}) f GROUP BY ss_d_date, ss_store_sk")


def _bounds_sql(source: str = DATED_FACT_SQL) -> str:
    return (f"SELECT ss_store_sk, min(ss_d_date) AS min_d_date, max(ss_d_date) AS max_d_date "
            f"FROM ({source}) f GROUP BY ss_store_sk")


def _spine_sql(source: str = DATED_FACT_SQL) -> str:
    return f"""
SELECT b.ss_store_sk, c.d_date AS ss_d_date
FROM ({_bounds_sql(source)}) b
JOIN date_dim c ON c.d_date BETWEEN b.min_d_date AND b.max_d_date
"""


def _gap_fill_sql(source: str = DATED_FACT_SQL) -> str:
    return f"""
SELECT s.ss_d_date, s.ss_store_sk, CAST(coalesce(m.avg_ss_quantity, 0.0) AS DOUBLE)
       AS avg_ss_quantity
FROM ({_spine_sql(source)}) s
LEFT JOIN ({_daily_mean_sql(source)}) m
  ON m.ss_store_sk = s.ss_store_sk AND m.ss_d_date = s.ss_d_date
"""


def _ma_sql(source: str = DATED_FACT_SQL) -> str:
    frames = ", ".join(
        f'avg(avg_ss_quantity) OVER (PARTITION BY ss_store_sk ORDER BY ss_d_date '
        f'ROWS BETWEEN {n} PRECEDING AND CURRENT ROW) AS "{name}"'
        for name, n in RETAIL.ma_windows)
    return f"SELECT ss_d_date, ss_store_sk, avg_ss_quantity, {frames} FROM ({_gap_fill_sql(source)}) g"


_UNDATED_EXCLUDED_SQL = f"""
SELECT {', '.join('f.' + c for c in _BASE_COLS)}, d.d_date AS ss_d_date
FROM ({FILLED_FACT_SQL}) f JOIN date_dim d ON d.d_date_sk = f.ss_sold_date_sk
"""

# report name -> (dimension, entity, name columns, k)
_REPORTS = {
    "products": ("item", "ss_item_sk", ("i_product_name",), 10),
    "stores": ("store", "ss_store_sk", ("s_store_name",), 3),
    "customers": ("customer", "ss_customer_sk", ("c_first_name", "c_last_name"), 20),
}


def _totals_sql(entity: str) -> str:
    return (f"SELECT {entity}, CAST(sum(ss_quantity) AS BIGINT) AS sum_sold "
            f"FROM ({FILLED_FACT_SQL}) f GROUP BY {entity}")


def _top_sql(report: str) -> str:
    dim_name, entity, names, k = _REPORTS[report]
    d = RETAIL.dimension(dim_name)
    known = " AND ".join(f"{n} <> 'UNKNOWN'" for n in names)
    picked = ", ".join(f"min({n}) AS {n}" for n in names)
    return f"""
SELECT t.{entity}, {', '.join('m.' + n for n in names)}, t.sum_sold
FROM ({_totals_sql(entity)}) t
JOIN (SELECT {d.key}, {picked} FROM ({_conformed_sql(dim_name)}) c WHERE {known}
      GROUP BY {d.key}) m ON m.{d.key} = t.{entity}
ORDER BY t.sum_sold DESC, t.{entity} ASC
LIMIT {k}
"""


def _unknown_keys_sql(report: str) -> str:
    dim_name, _, names, _ = _REPORTS[report]
    d = RETAIL.dimension(dim_name)
    unknown = " AND ".join(f"{n} = 'UNKNOWN'" for n in names)
    return f"SELECT DISTINCT {d.key} AS k FROM ({_conformed_sql(dim_name)}) c WHERE {unknown}"


def _unknown_sql(report: str) -> str:
    _, entity, names, _ = _REPORTS[report]
    labels = ", ".join(f"'UNKNOWN' AS {n}" for n in names)
    group = ", ".join(str(i + 1) for i in range(len(names)))
    return f"""
SELECT {labels}, CAST(sum(t.sum_sold) AS BIGINT) AS sum_sold
FROM ({_totals_sql(entity)}) t
WHERE t.{entity} IN ({_unknown_keys_sql(report)})
GROUP BY {group}
"""


def _unknown_left_sql() -> str:
    parts = []
    for report, (_, entity, _, _) in _REPORTS.items():
        parts.append(f"""
SELECT '{report}' AS report, CAST(sum(t.sum_sold) AS BIGINT) AS sum_sold
FROM ({_unknown_keys_sql(report)}) u LEFT JOIN ({_totals_sql(entity)}) t ON t.{entity} = u.k
GROUP BY 1""")
    return " UNION ALL ".join(parts)


def _label_units_sql(table: str) -> str:
    dd = next(x for x in RETAIL.derived if x.output_table == table)
    d = RETAIL.dimension(dd.source)
    return f"""
SELECT coalesce(c.{dd.attribute}, 'UNKNOWN') AS {dd.value_col},
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(f.ss_quantity) AS BIGINT) AS sum_sold
FROM ({FILLED_FACT_SQL}) f
LEFT JOIN (SELECT {d.key}, min({dd.attribute}) AS {dd.attribute}
           FROM ({_conformed_sql(dd.source)}) x GROUP BY 1) c ON c.{d.key} = f.{d.fact_key}
GROUP BY 1
"""


_MONTHLY_SQL = f"""
SELECT ss_store_sk, CAST(date_trunc('month', ss_d_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(ss_quantity) AS BIGINT) AS sum_ss_quantity,
       CAST(sum(ss_net_paid) AS DECIMAL(27,2)) AS sum_ss_net_paid
FROM ({DATED_FACT_SQL}) f GROUP BY 1, 2
"""


_WEEKLY_SQL = f"""
SELECT ss_store_sk, CAST(date_trunc('week', ss_d_date) AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(ss_quantity) AS BIGINT) AS sum_ss_quantity,
       CAST(sum(ss_net_paid) AS DECIMAL(27,2)) AS sum_ss_net_paid
FROM ({DATED_FACT_SQL}) f GROUP BY 1, 2
"""

_CUSTOMER_SPAN_SQL = f"""
SELECT f.ss_customer_sk, min(d.d_date) AS first_d_date, max(d.d_date) AS last_d_date,
       CAST(count(DISTINCT f.ss_ticket_number) AS BIGINT) AS ticket_count,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(f.ss_quantity) AS BIGINT) AS sum_sold
FROM ({FILLED_FACT_SQL}) f LEFT JOIN date_dim d ON d.d_date_sk = f.ss_sold_date_sk
GROUP BY f.ss_customer_sk
"""


def _orphans_sql() -> str:
    parts = []
    for d in RETAIL.dimensions:
        parts.append(f"""
SELECT '{d.name}' AS dimension, CAST(s.{d.fact_key} AS BIGINT) AS orphan_key,
       CAST(count(*) AS BIGINT) AS line_count
FROM store_sales s
WHERE s.{d.fact_key} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {d.raw_table} r WHERE r.{d.key} = s.{d.fact_key})
GROUP BY 2""")
    return " UNION ALL ".join(parts)


def _key_check_sql() -> str:
    parts = []
    for table, col in RETAIL.key_checks:
        parts.append(f"""
SELECT '{table}' AS table_name, '{col}' AS key_column, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT {col}) + coalesce(max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END), 0)
            AS BIGINT) AS distinct_keys,
       count(*) = count(DISTINCT {col}) + coalesce(max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END), 0)
            AS passed
FROM {table}""")
    return " UNION ALL ".join(parts)


def _scan_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST({len(s.fields)} AS INTEGER) AS column_count FROM {t}"
        for t, s in RAW_SCHEMAS.items())


def _bucket_sql(expr: str, m: int, seed: int = 0) -> str:
    text = f"coalesce(CAST({expr} AS VARCHAR), chr(0) || 'null')"
    return f"(CAST(('0x' || substr(md5('{seed}:' || {text}), 1, 8)) AS BIGINT) % {m})"


_SAMPLE_TICKETS_SQL = f"SELECT * FROM store_sales WHERE {_bucket_sql('ss_ticket_number', 50)} = 0"

_SAMPLE_DIMENSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS row_key, {b} AS business_id "
    f"FROM {t} WHERE {_bucket_sql(b, m)} <> 0"
    for t, k, b, m in (("store_customer", "c_customer_sk", "c_customer_id", 8),
                       ("item", "i_item_sk", "i_item_id", 8),
                       ("store", "s_store_sk", "s_store_id", 10)))


_TABLE_SQL = {
    "d_customer": _conformed_sql("customer"),
    "d_date_dim": _conformed_sql("date"),
    "d_item": _dimension_sql("item"),
    "d_store": _dimension_sql("store"),
    "d_item_category": _derived_sql("d_item_category"),
    "d_store_city": _derived_sql("d_store_city"),
    "d_store_country": _derived_sql("d_store_country"),
    "f_store_sales": _fact_sql(),
    "d_customer_invalid": _audit_sql("customer"),
    "d_date_dim_invalid": _audit_sql("date"),
    "d_item_invalid": _audit_sql("item"),
    "d_store_invalid": _audit_sql("store"),
    "a_store_sales_store_lvl": _daily_sql("ss_store_sk"),
    "a_store_sales_customer_lvl": _daily_sql("ss_customer_sk"),
    "a_store_sales_item_lvl": _daily_sql("ss_item_sk"),
    "a_store_sales_store_quantity_ma": _ma_sql(),
}

# Number of columns of each table, as the build writes it.
_TABLE_WIDTH = {"d_customer": 15, "d_date_dim": 28, "d_item": 23, "d_store": 31,
                "d_item_category": 2, "d_store_city": 2, "d_store_country": 2,
                "f_store_sales": 22, "a_store_sales_store_lvl": 30,
                "a_store_sales_customer_lvl": 30, "a_store_sales_item_lvl": 30,
                "a_store_sales_store_quantity_ma": 6}


def _table_counts_sql(tables) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM ({_TABLE_SQL[t]}) x" for t in tables)


def _catalog_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST({_TABLE_WIDTH[t]} AS INTEGER) AS column_count, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM ({_TABLE_SQL[t]}) x"
        for t in RETAIL.queryable_tables)


def _sample_counts_sql() -> str:
    parts = [f"SELECT 'store_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
             f"FROM ({_SAMPLE_TICKETS_SQL}) x"]
    for t, b, m in (("store_customer", "c_customer_id", 8), ("item", "i_item_id", 8),
                    ("store", "s_store_id", 10)):
        parts.append(f"SELECT '{t}', CAST(count(*) AS BIGINT) FROM {t} "
                     f"WHERE {_bucket_sql(b, m)} <> 0")
    parts.append("SELECT 'date_dim', CAST(count(*) AS BIGINT) FROM date_dim")
    return " UNION ALL ".join(parts)


_CHECK_NAMES = ("fact_rows_kept", "one_row_per_key_customer", "one_row_per_key_item",
                "one_row_per_key_store", "one_row_per_key_date", "audit_partition_customer",
                "audit_partition_item", "audit_partition_store", "audit_partition_date",
                "units_agree", "series_gap_free")

# On inputs that keep their promises every law holds.
_INVARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS check_name, true AS passed" for c in _CHECK_NAMES)


def _reports_sql() -> str:
    parts = []
    for report, (_, entity, names, _) in _REPORTS.items():
        second = names[1] if len(names) > 1 else "CAST(NULL AS VARCHAR)"
        parts.append(f"""
SELECT 'top_{report}' AS report,
       CAST(row_number() OVER (ORDER BY sum_sold DESC, {entity}) AS INTEGER) AS rank,
       CAST({entity} AS BIGINT) AS entity_sk, {names[0]} AS name_1, {second} AS name_2,
       sum_sold FROM ({_top_sql(report)}) t""")
    for report, (_, _, names, _) in _REPORTS.items():
        second = names[1] if len(names) > 1 else "CAST(NULL AS VARCHAR)"
        parts.append(f"""
SELECT 'unknown_{report}', CAST(1 AS INTEGER), CAST(NULL AS BIGINT), {names[0]}, {second},
       sum_sold FROM ({_unknown_sql(report)}) u""")
    return " UNION ALL ".join(parts)


_PARTITIONED_SQL = (f"SELECT ss_d_date, CAST(count(*) AS BIGINT) AS row_count "
                    f"FROM ({_fact_sql()}) f GROUP BY ss_d_date")


_ASSORTMENT_SQL = """
WITH version AS (
    SELECT *, row_number() OVER (PARTITION BY i_item_id ORDER BY i_rec_start_date DESC, i_item_sk DESC) AS age FROM item),
sold AS (
    SELECT i.i_item_id, count(*) AS n, sum(coalesce(ss_quantity, 0)) AS units, min(d_date) AS a, max(d_date) AS b
    FROM store_sales JOIN item i ON ss_item_sk = i_item_sk LEFT JOIN date_dim ON ss_sold_date_sk = d_date_sk GROUP BY 1)
SELECT v.i_item_id, coalesce(v.i_product_name, 'UNKNOWN') AS i_product_name, coalesce(v.i_category, 'UNKNOWN') AS i_category,
       (SELECT count(*) FROM item i WHERE i.i_item_id = v.i_item_id) AS version_count, coalesce(n, 0) AS line_count,
       units AS sum_sold, a AS first_sale, b AS last_sale
FROM version v LEFT JOIN sold ON v.i_item_id = sold.i_item_id WHERE age = 1"""

_RETENTION_SQL = """
WITH line AS (
    SELECT ss_customer_sk AS c, date_trunc('month', d_date)::DATE AS m, coalesce(ss_net_paid, 0) AS paid
    FROM store_sales JOIN date_dim ON ss_sold_date_sk = d_date_sk
    WHERE ss_customer_sk <> -1 AND d_date <> DATE '1990-01-01'),
won AS (SELECT c, min(m) AS cohort FROM line GROUP BY c),
size AS (SELECT cohort, count(*) AS n FROM won GROUP BY cohort)
SELECT cohort AS cohort_month, datediff('month', cohort, m) AS months_since, any_value(n) AS cohort_size,
       count(DISTINCT c) AS active_customers, count(DISTINCT c) / any_value(n) AS retention, sum(paid) AS sum_net_paid
FROM line JOIN won USING (c) JOIN size USING (cohort) GROUP BY cohort, m"""

_SALES_BY_YEAR_SQL = """
SELECT coalesce(d_year, 0) AS d_year, coalesce(i_category, 'UNKNOWN') AS ic_category, coalesce(s_country, 'UNKNOWN') AS sc_country,
       count(*) AS line_count, sum(coalesce(ss_quantity, 0)) AS sum_sold, sum(coalesce(ss_net_paid, 0)) AS sum_net_paid
FROM store_sales LEFT JOIN date_dim ON ss_sold_date_sk = d_date_sk
LEFT JOIN item ON ss_item_sk = i_item_sk LEFT JOIN store ON ss_store_sk = s_store_sk GROUP BY 1, 2, 3"""


_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT ss_ticket_number AS t, ss_item_sk AS i FROM store_sales
                 WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
     held AS (SELECT i, count(*) AS n FROM baskets GROUP BY i),
     pairs AS (SELECT a.i, b.i AS j, count(*) AS shared FROM baskets a JOIN baskets b ON a.t = b.t AND a.i <> b.i GROUP BY a.i, b.i),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY i ORDER BY shared DESC, j) AS r FROM pairs)
SELECT r.i AS ss_item_sk, CAST(r.r AS INTEGER) AS rank, r.j AS partner_item_sk, r.shared AS shared_tickets,
       r.shared / h.n AS confidence, (r.shared / h.n) / (p.n / (SELECT count(DISTINCT t) FROM baskets)) AS lift
FROM ranked r JOIN held h ON r.i = h.i JOIN held p ON r.j = p.i WHERE r.r <= 10
"""

def _profile_sql() -> str:
    keys = {*RETAIL.fact_keys, *(d.key for d in RETAIL.dimensions)}
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            kind = f.dataType.simpleString()
            default = {"string": "'UNKNOWN'", "date": "DATE '1990-01-01'"}.get(kind, "-1" if f.name in keys else "0")
            parts.append(f"""SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count,
                count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count,
                count(*) FILTER ({f.name} = {default}) AS default_count,
                CAST(min({f.name}) AS VARCHAR) AS min_value, CAST(max({f.name}) AS VARCHAR) AS max_value FROM {table}""")
    return " UNION ALL ".join(parts)


# Each supplier's days of order lines, with its name.
_SUPPLIER_DAYS_SQL = """
WITH lines AS (
    SELECT coalesce(CAST(l_shipdate AS DATE), DATE '1990-01-01') AS ship_date, coalesce(l_suppkey, -1) AS l_suppkey,
           coalesce(l_partkey, -1) AS p, l_orderkey AS o,
           CASE WHEN l_quantity IS NULL OR isnan(l_quantity) THEN 0 ELSE l_quantity END AS q,
           CASE WHEN l_extendedprice IS NULL OR isnan(l_extendedprice) THEN 0 ELSE l_extendedprice END AS e
    FROM lineitem)
SELECT ship_date, l_suppkey, coalesce(any_value(s_name), 'UNKNOWN') AS s_name, count(*) AS line_count,
       count(DISTINCT p) AS cnt_dist_l_partkey, count(DISTINCT o) AS cnt_dist_l_orderkey,
       sum(q) AS sum_l_quantity, sum(e) AS sum_l_extendedprice, avg(q) AS avg_l_quantity, avg(e) AS avg_l_extendedprice
FROM lines LEFT JOIN supplier ON s_suppkey = l_suppkey GROUP BY ALL
"""


ORACLE_SQL: dict[str, str] = {
    "scan_source": _scan_sql(),
    "fill_defaults": FILLED_FACT_SQL,
    "key_check": _key_check_sql(),
    "dim_customer": _conformed_sql("customer"),
    "dim_date": _conformed_sql("date"),
    "dim_item": _dimension_sql("item"),
    "dim_store": _dimension_sql("store"),
    "dim_category": _derived_sql("d_item_category"),
    "dim_city": _derived_sql("d_store_city"),
    "source_profile": _profile_sql(),
    "dim_country": _derived_sql("d_store_country"),
    "audit_customer": _audit_sql("customer"),
    "audit_date": _audit_sql("date"),
    "audit_item": _audit_sql("item"),
    "audit_store": _audit_sql("store"),
    "fact_sales": _fact_sql(),
    "daily_store": _daily_sql("ss_store_sk"),
    "daily_customer": _daily_sql("ss_customer_sk"),
    "daily_item": _daily_sql("ss_item_sk"),
    "store_activity_bounds": _bounds_sql(),
    "calendar_spine": _spine_sql(),
    "gap_fill": _gap_fill_sql(),
    "moving_averages": _ma_sql(),
    "moving_averages_dated": _ma_sql(_UNDATED_EXCLUDED_SQL),
    "top_products": _top_sql("products"),
    "top_stores": _top_sql("stores"),
    "top_customers": _top_sql("customers"),
    "unknown_products": _unknown_sql("products"),
    "unknown_stores": _unknown_sql("stores"),
    "unknown_customers": _unknown_sql("customers"),
    "unknown_sales_left": _unknown_left_sql(),
    "category_units": _label_units_sql("d_item_category"),
    "city_units": _label_units_sql("d_store_city"),
    "country_units": _label_units_sql("d_store_country"),
    "monthly_store_units": _MONTHLY_SQL,
    "weekly_store_units": _WEEKLY_SQL,
    "assortment_sales": _ASSORTMENT_SQL,
    "customer_retention": _RETENTION_SQL,
    "items_bought_together": _TOGETHER_SQL,
    "warehouse_sql": _SALES_BY_YEAR_SQL,
    "customer_activity_span": _CUSTOMER_SPAN_SQL,
    "fact_orphan_keys": _orphans_sql(),
    "sample_tickets": _SAMPLE_TICKETS_SQL,
    "sample_dimensions": _SAMPLE_DIMENSIONS_SQL,
    "sample_dataset": _sample_counts_sql(),
    "warehouse_build": _table_counts_sql(RETAIL.warehouse_tables),
    "catalog_tables": _catalog_sql(),
    "warehouse_invariants": _INVARIANTS_SQL,
    "warehouse_reports": _reports_sql(),
    "order_warehouse_build": _SUPPLIER_DAYS_SQL,
    "sink_overwrite": _fact_sql(),
    "sink_partitioned": _PARTITIONED_SQL,
}
