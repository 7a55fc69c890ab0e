"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each constant is a self-contained query over the raw tables registered as
views under their own names.  The test suite runs them in DuckDB and
compares the Spark results with them; they are independent statements of
the same rules, written as plain window-function SQL.
"""

from __future__ import annotations

from emporia.specs import (
    COMMERCE_SPECS,
    DOUBLE,
    INT,
    MONEY,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SESSIONS,
    TEXT,
    TS,
    USERS,
    DatasetSpec,
    exact_amounts,
)

# Unicode white space (RE2 spelling of the White_Space property).
_WS = r"[\s\x0b\p{Z}\x{85}]"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DASHED = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?"
_SLASHED = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{1,2})?"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def text(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def as_int(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_DECIMAL}') "
        f"THEN try_cast(trunc(try_cast({s} AS DOUBLE)) AS INTEGER) END)"
    )


def as_double(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_DECIMAL}') THEN try_cast({s} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?(inf|infinity)') "
        f"THEN CASE WHEN starts_with({s}, '-') THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END)"
    )


def as_ts(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_DASHED}') "
        f"THEN try_strptime({s}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%Y-%m-%dT%H:%M:%S']) "
        f"WHEN regexp_full_match({s}, '{_SLASHED}') "
        f"THEN try_strptime({s}, ['%m/%d/%Y %H:%M', '%m/%d/%Y']) END)"
    )


def as_money(x: str) -> str:
    return f"CASE WHEN abs({as_double(x)}) < 1e10 THEN round(try_cast({strip(x)} AS DECIMAL(38, 12)), 2) ELSE 0 END"


_TYPED = {TEXT: text, INT: as_int, DOUBLE: as_double, TS: as_ts, MONEY: as_money}


def md5_normalized(fields: list[str]) -> str:
    parts = ", ".join(f"coalesce(lower({strip(f)}), '')" for f in fields)
    return f"md5(concat_ws('|', {parts}))"


def md5_raw(fields: list[str], null_token: str) -> str:
    parts = ", ".join(f"coalesce({f}, '{null_token}')" for f in fields)
    return f"md5(concat_ws('|', {parts}))"


def dimension_sql(spec: DatasetSpec) -> str:
    types = spec.types
    keys = ", ".join(_TYPED[types[k]](k) for k in spec.keys)
    where = " AND ".join(f"{_TYPED[types[k]](k)} IS NOT NULL" for k in spec.keys if types[k] == INT)
    cols = ", ".join(f"{_TYPED[t](c)} AS {c}" for c, t in spec.columns)
    return (
        f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} "
        f"ORDER BY load_batch, arrival_no) AS _rn FROM {spec.raw_table}"
        f"{' WHERE ' + where if where else ''}) WHERE _rn = 1"
    )


DIMENSION_SQL = {f"dim_{s.name}": dimension_sql(s) for s in COMMERCE_SPECS}


def with_dims(*names: str) -> str:
    return "WITH " + ", ".join(f"{n} AS ({DIMENSION_SQL[n]})" for n in names) + " "


def _round2(num: str, den: str) -> str:
    """num / den rounded half away from zero to 2 places, exactly."""
    return (
        f"(sign({num}) * ((abs({num})::HUGEINT * 200 + ({den})) // (2 * ({den}))) / 100.0)::DOUBLE"
    )


PAYMENT_MIX_SQL = with_dims("dim_payments") + (
    "SELECT payment_type, count(*) AS txn_cnt, "
    + _round2("count(*) * 100", "(SELECT count(*) FROM dim_payments)")
    + " AS pct FROM dim_payments GROUP BY payment_type"
)

ORDERS_BY_HOUR_SQL = with_dims("dim_orders") + (
    "SELECT hour(order_date)::INTEGER AS hour_of_day, count(*) AS orders FROM dim_orders "
    "WHERE order_date IS NOT NULL GROUP BY 1"
)

ORDERS_BY_MONTH_SQL = with_dims("dim_orders") + (
    "SELECT month(order_date)::INTEGER AS month_num, strftime(order_date, '%b') AS month_name, "
    "count(*) AS orders FROM dim_orders WHERE order_date IS NOT NULL GROUP BY 1, 2"
)

_ROUTE_JOIN = (
    "FROM dim_order_items i JOIN dim_sellers s ON i.seller_id = s.seller_id "
    "JOIN dim_orders o ON i.order_id = o.order_id JOIN dim_users u ON o.user_name = u.user_name "
)
_ROUTE_DIMS = with_dims("dim_order_items", "dim_sellers", "dim_orders", "dim_users")

TOP_ROUTES_SQL = _ROUTE_DIMS + (
    "SELECT s.seller_state || '→' || u.customer_state AS route, count(DISTINCT i.order_id) AS orders "
    + _ROUTE_JOIN
    + "GROUP BY 1 ORDER BY orders DESC, route ASC NULLS LAST LIMIT 15"
)

DELIVERY_BY_STATE_SQL = with_dims("dim_orders", "dim_users") + (
    "SELECT customer_state, "
    + _round2("sum(date_diff('day', order_date::DATE, delivered_date::DATE))", "count(*)")
    + " AS avg_ship_days, "
    + _round2("sum(date_diff('day', estimated_time_delivery::DATE, delivered_date::DATE))", "count(*)")
    + " AS avg_actual_minus_est_days, "
    + _round2("100 * sum((delivered_date > estimated_time_delivery)::INTEGER)", "count(*)")
    + " AS pct_late FROM dim_orders o JOIN dim_users u ON o.user_name = u.user_name "
    "WHERE order_date IS NOT NULL AND delivered_date IS NOT NULL "
    "AND estimated_time_delivery IS NOT NULL GROUP BY customer_state"
)

AVG_INSTALLMENTS_SQL = with_dims("dim_payments") + (
    "SELECT avg(payment_installments)::DOUBLE AS avg_installments FROM dim_payments"
)

_DELAY_PAIRS = (
    "SELECT (epoch(delivered_date) - epoch(estimated_time_delivery)) / 86400 AS fx, "
    "feedback_score::DOUBLE AS y FROM dim_feedback f JOIN dim_orders o ON f.order_id = o.order_id "
    "WHERE delivered_date IS NOT NULL AND estimated_time_delivery IS NOT NULL "
    "AND feedback_score IS NOT NULL"
)
_DELAY_DIMS = with_dims("dim_orders", "dim_feedback")

DELAY_SCORE_CORRELATION_SQL = _DELAY_DIMS + (
    f", pairs AS (SELECT trunc(fx)::DOUBLE AS x, y FROM ({_DELAY_PAIRS})) "
    "SELECT covar_pop(x, y) / (nullif(stddev_samp(x), 0) * nullif(stddev_samp(y), 0)) "
    "AS pearson_corr FROM pairs"
)

DELAY_SCORE_PEARSON_SQL = _DELAY_DIMS + (
    f", pairs AS (SELECT trunc(fx)::DOUBLE AS x, y FROM ({_DELAY_PAIRS})) "
    "SELECT covar_samp(x, y) / (nullif(stddev_samp(x), 0) * nullif(stddev_samp(y), 0)) "
    "AS pearson_r FROM pairs"
)

SELLER_DELIVERY_PERFORMANCE_SQL = with_dims("dim_order_items", "dim_orders") + (
    ", p AS (SELECT DISTINCT i.seller_id, i.order_id, delivered_date, estimated_time_delivery "
    "FROM dim_order_items i JOIN dim_orders o ON i.order_id = o.order_id WHERE i.seller_id IS NOT NULL), "
    "a AS (SELECT seller_id, count(*) AS orders, "
    "count(*) FILTER (WHERE delivered_date IS NOT NULL AND estimated_time_delivery IS NOT NULL) AS d, "
    "count(*) FILTER (WHERE delivered_date > estimated_time_delivery) AS l FROM p GROUP BY seller_id) "
    "SELECT seller_id, orders, d AS delivered_orders, CASE WHEN d > 0 THEN "
    + _round2("100 * l", "d")
    + " END AS pct_late FROM a"
)

CATEGORY_REVENUE_SQL = with_dims("dim_order_items", "dim_products") + (
    "SELECT p.product_category, count(*) AS lines, sum(price) AS revenue, sum(shipping_cost) AS freight "
    "FROM dim_order_items i LEFT JOIN dim_products p ON i.product_id = p.product_id "
    "GROUP BY p.product_category"
)

MONTHLY_PAYMENT_MIX_SQL = with_dims("dim_payments", "dim_orders") + (
    "SELECT date_trunc('month', order_date)::DATE AS order_month, payment_type, count(*) AS payments, "
    "sum(payment_value) AS value FROM dim_payments p JOIN dim_orders o ON p.order_id = o.order_id "
    "WHERE order_date IS NOT NULL GROUP BY 1, 2"
)

LATE_DELIVERY_FEEDBACK_SQL = with_dims("dim_feedback", "dim_orders") + (
    "SELECT delivered_date > estimated_time_delivery AS late, count(*) AS ratings, "
    "avg(feedback_score)::DOUBLE AS avg_score FROM dim_feedback f JOIN dim_orders o "
    "ON f.order_id = o.order_id WHERE delivered_date IS NOT NULL AND "
    "estimated_time_delivery IS NOT NULL AND feedback_score IS NOT NULL GROUP BY 1"
)

TOP_CUSTOMERS_SQL = with_dims("dim_orders", "dim_users") + (
    ", t AS (SELECT user_name, count(*) AS orders FROM dim_orders WHERE user_name IS NOT NULL "
    "GROUP BY user_name ORDER BY orders DESC, user_name ASC LIMIT 10) "
    "SELECT t.user_name, u.customer_state, t.orders FROM t LEFT JOIN dim_users u "
    "ON t.user_name = u.user_name"
)


def routes_sql(spec: DatasetSpec) -> str:
    """Routes of every row: first of key staged, first later copy archived."""
    types = spec.types
    keys = [f"{_TYPED[types[k]](k)} AS {k}" for k in spec.keys]
    key_names = ", ".join(spec.keys)
    return (
        f"WITH p AS (SELECT load_batch, arrival_no, {', '.join(keys)}, "
        f"{md5_normalized(spec.business_columns)} AS md5_hash FROM {spec.raw_table}), "
        f"k AS (SELECT *, row_number() OVER (PARTITION BY {key_names} ORDER BY load_batch, arrival_no) "
        "AS rk FROM p), "
        "h AS (SELECT *, row_number() OVER (PARTITION BY md5_hash, rk = 1 "
        "ORDER BY load_batch, arrival_no) AS rh FROM k) "
        f"SELECT load_batch, arrival_no, {key_names}, md5_hash, CASE WHEN rk = 1 THEN 'stage' "
        "WHEN rh = 1 THEN 'archive' ELSE 'skip' END AS route FROM h"
    )


ROUTES_SQL = {s.name: routes_sql(s) for s in COMMERCE_SPECS}


def _routing_counts(select: str) -> str:
    parts = [
        f"SELECT '{s.name}' AS table_name, {select} FROM ({ROUTES_SQL[s.name]})" for s in COMMERCE_SPECS
    ]
    return " UNION ALL ".join(parts)


STAGE_ROW_COUNTS_SQL = _routing_counts("count(*) FILTER (WHERE route = 'stage') AS n")
ARCHIVE_COUNTS_SQL = _routing_counts("count(*) FILTER (WHERE route = 'archive') AS n")
LOAD_ALL_LANDED_FILES_SQL = _routing_counts(
    "count(*) AS rows_read, count(*) FILTER (WHERE route = 'stage') AS staged, "
    "count(*) FILTER (WHERE route = 'archive') AS archived, "
    "count(*) FILTER (WHERE route = 'skip') AS skipped"
)

REFERENCE_SQL = {
    **DIMENSION_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "orders_by_hour": ORDERS_BY_HOUR_SQL,
    "orders_by_month": ORDERS_BY_MONTH_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "delivery_by_state": DELIVERY_BY_STATE_SQL,
    "avg_installments": AVG_INSTALLMENTS_SQL,
    "delay_score_correlation": DELAY_SCORE_CORRELATION_SQL,
    "delay_score_pearson": DELAY_SCORE_PEARSON_SQL,
    "seller_delivery_performance": SELLER_DELIVERY_PERFORMANCE_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "monthly_payment_mix": MONTHLY_PAYMENT_MIX_SQL,
    "late_delivery_feedback": LATE_DELIVERY_FEEDBACK_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    **{f"load_{s.name}_with_archive": ROUTES_SQL[s.name] for s in COMMERCE_SPECS},
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
    "archive_counts": ARCHIVE_COUNTS_SQL,
    "load_all_landed_files": LOAD_ALL_LANDED_FILES_SQL,
    "raw_to_route_report": TOP_ROUTES_SQL,
}


ORPHAN_ORDER_ITEMS_SQL = with_dims("dim_order_items", "dim_orders") + (
    "SELECT order_id, order_item_id, seller_id FROM dim_order_items i "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_orders o WHERE o.order_id = i.order_id)"
)
ORPHAN_FEEDBACK_SQL = with_dims("dim_feedback", "dim_orders") + (
    "SELECT feedback_id, order_id FROM dim_feedback f "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_orders o WHERE o.order_id = f.order_id)"
)
UNKNOWN_SELLER_ITEMS_SQL = with_dims("dim_order_items", "dim_sellers") + (
    "SELECT order_id, order_item_id, seller_id FROM dim_order_items i "
    "WHERE NOT EXISTS (SELECT 1 FROM dim_sellers s WHERE s.seller_id = i.seller_id)"
)


def _overflow(table: str, widths: dict[str, int]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, arrival_no, '{c}' AS column_name, "
        f"length({strip(c)})::INTEGER AS length FROM {table} WHERE length({strip(c)}) > {w}"
        for c, w in widths.items()
    )


VARCHAR_OVERFLOW_ROWS_SQL = " UNION ALL ".join(
    [
        _overflow("raw_orders", {c: 64 for c in ORDERS.business_columns}),
        _overflow("raw_users", {"user_name": 64, "customer_zip_code": 20, "customer_city": 100, "customer_state": 100}),
        _overflow("raw_sellers", {"seller_id": 64, "seller_zip_code": 20, "seller_city": 100, "seller_state": 100}),
        _overflow("raw_products", {"product_id": 64, "product_category": 64}),
    ]
)

KEY_CONTENT_CONFLICTS_SQL = (
    f"SELECT {strip('order_id')} AS order_id, count(DISTINCT {md5_normalized(ORDERS.business_columns)}) "
    "AS versions, count(*) AS rows, min(load_batch) AS first_batch, max(load_batch) AS last_batch "
    "FROM raw_orders GROUP BY 1 HAVING count(DISTINCT "
    f"{md5_normalized(ORDERS.business_columns)}) >= 2"
)

DELIVERY_DATE_ANOMALIES_SQL = with_dims("dim_orders") + (
    "SELECT order_id, order_date, order_approved_date, delivered_date, CASE "
    "WHEN coalesce(delivered_date < order_date, false) AND coalesce(order_approved_date < order_date, false) "
    "THEN 'both' WHEN coalesce(delivered_date < order_date, false) THEN 'delivered_before_order' "
    "ELSE 'approved_before_order' END AS anomaly FROM dim_orders "
    "WHERE coalesce(delivered_date < order_date, false) OR coalesce(order_approved_date < order_date, false)"
)

DUPLICATE_ORDER_KEYS_SQL = (
    f"SELECT {strip('order_id')} AS order_id, count(*) AS n FROM raw_orders GROUP BY 1 HAVING count(*) > 1"
)
DUPLICATE_FEEDBACK_KEYS_SQL = (
    f"SELECT {strip('feedback_id')} AS feedback_id, count(*) AS n FROM raw_feedback "
    "GROUP BY 1 HAVING count(*) > 1"
)

TIMESTAMP_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT arrival_no, '{c}' AS column_name, {c} AS raw_value FROM raw_orders "
    f"WHERE {strip(c)} <> '' AND {as_ts(c)} IS NULL"
    for c, t in ORDERS.columns
    if t == TS
)

NUMERIC_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{tbl}' AS table_name, arrival_no, '{c}' AS column_name, {c} AS raw_value FROM {tbl} "
    f"WHERE {strip(c)} <> '' AND NOT regexp_full_match({strip(c)}, '{_DECIMAL}')"
    for tbl, cols in (
        ("raw_order_items", ("order_item_id", "price", "shipping_cost")),
        ("raw_payments", ("payment_sequential", "payment_installments", "payment_value")),
    )
    for c in cols
)

_SELLER_FIELDS = SELLERS.business_columns
FINGERPRINT_VARIANTS_SQL = (
    f"SELECT arrival_no, {md5_normalized(_SELLER_FIELDS)} AS md5_normalized, "
    f"{md5_raw(_SELLER_FIELDS, 'None')} AS md5_raw_null, {md5_raw(_SELLER_FIELDS, '')} AS md5_raw_absent, "
    f"md5(concat_ws('|', {', '.join(_SELLER_FIELDS)})) AS md5_skip_nulls FROM raw_sellers"
)

REFERENCE_SQL.update(
    {
        "orphan_order_items": ORPHAN_ORDER_ITEMS_SQL,
        "orphan_feedback": ORPHAN_FEEDBACK_SQL,
        "unknown_seller_items": UNKNOWN_SELLER_ITEMS_SQL,
        "varchar_overflow_rows": VARCHAR_OVERFLOW_ROWS_SQL,
        "key_content_conflicts": KEY_CONTENT_CONFLICTS_SQL,
        "delivery_date_anomalies": DELIVERY_DATE_ANOMALIES_SQL,
        "duplicate_order_keys": DUPLICATE_ORDER_KEYS_SQL,
        "duplicate_feedback_keys": DUPLICATE_FEEDBACK_KEYS_SQL,
        "timestamp_parse_audit": TIMESTAMP_PARSE_AUDIT_SQL,
        "numeric_parse_audit": NUMERIC_PARSE_AUDIT_SQL,
        "fingerprint_variants": FINGERPRINT_VARIANTS_SQL,
    }
)


def _session_value(name: str, kind: str) -> str:
    if kind == "flag":
        s = f"lower({strip(name)})"
        return f"(CASE WHEN {s} IN ('true', '1') THEN '1' WHEN {s} IN ('false', '0') THEN '0' END)"
    return strip(name)


def _session_flag(name: str) -> str:
    s = f"lower({strip(name)})"
    return f"(CASE WHEN {s} IN ('true', '1') THEN 1 WHEN {s} IN ('false', '0') THEN 0 END)"


_SESSION_MD5 = "md5(concat_ws('|', {}))".format(
    ", ".join(f"'{c}=' || coalesce({_session_value(c, t)}, '')" for c, t in SESSIONS.columns)
)

SESSION_STAGE_SQL = (
    f"SELECT md5_hash, load_batch, arrival_no, Month, Weekend, Revenue, VisitorType FROM ("
    f"SELECT {_SESSION_MD5} AS md5_hash, load_batch, arrival_no, {text('Month')} AS Month, "
    f"{text('VisitorType')} AS VisitorType, "
    f"{_session_flag('Weekend')} AS Weekend, {_session_flag('Revenue')} AS Revenue, "
    f"row_number() OVER (PARTITION BY {_SESSION_MD5} ORDER BY load_batch, arrival_no) AS _rn "
    "FROM raw_sessions) WHERE _rn = 1"
)

STAGE_SESSIONS_SQL = (
    f"SELECT md5_hash, load_batch, arrival_no, Month, Weekend, Revenue FROM ({SESSION_STAGE_SQL})"
)

SESSION_DIMENSION_SQL = (
    f"WITH f AS (SELECT {_SESSION_MD5} AS md5_hash, min(load_batch) AS load_batch FROM raw_sessions "
    "GROUP BY 1) SELECT md5_hash, row_number() OVER (ORDER BY load_batch, md5_hash) AS dim_id, "
    "load_batch FROM f"
)

SESSION_CONVERSION_BY_MONTH_SQL = (
    f"SELECT Month, count(*) AS sessions, count(*) FILTER (WHERE Revenue = 1) AS purchases, "
    f"(count(*) FILTER (WHERE Revenue = 1))::DOUBLE / count(*) AS conversion "
    f"FROM ({SESSION_STAGE_SQL}) GROUP BY Month"
)

CONVERSION_BY_VISITOR_TYPE_SQL = (
    f"SELECT VisitorType, Weekend, count(*) AS sessions, count(*) FILTER (WHERE Revenue = 1) AS purchases, "
    f"(count(*) FILTER (WHERE Revenue = 1))::DOUBLE / count(*) AS conversion "
    f"FROM ({SESSION_STAGE_SQL}) GROUP BY VisitorType, Weekend"
)

TRAFFIC_TYPE_CONVERSION_SQL = (
    f"WITH s AS (SELECT * FROM (SELECT {_SESSION_MD5} AS md5_hash, {as_int('TrafficType')} AS TrafficType, "
    f"{as_double('BounceRates')} AS BounceRates, {_session_flag('Revenue')} AS Revenue, "
    f"row_number() OVER (PARTITION BY {_SESSION_MD5} ORDER BY load_batch, arrival_no) AS _rn "
    "FROM raw_sessions) WHERE _rn = 1) "
    "SELECT TrafficType, count(*) AS sessions, avg(BounceRates) AS avg_bounce_rate, "
    "count(*) FILTER (WHERE Revenue = 1) AS purchases, "
    "(count(*) FILTER (WHERE Revenue = 1))::DOUBLE / count(*) AS conversion FROM s GROUP BY TrafficType"
)

REFERENCE_SQL.update(
    {
        "traffic_type_conversion": TRAFFIC_TYPE_CONVERSION_SQL,
        "stage_sessions": STAGE_SESSIONS_SQL,
        "session_dimension": SESSION_DIMENSION_SQL,
        "session_conversion_by_month": SESSION_CONVERSION_BY_MONTH_SQL,
        "conversion_by_visitor_type": CONVERSION_BY_VISITOR_TYPE_SQL,
    }
)


# Promotion queries, stated in one pass over all runs.

_ORDER_FIELDS = ORDERS.business_columns
_FEEDBACK_CONTENT = ["order_id", "feedback_score", "feedback_form_sent_date", "feedback_answer_date"]
_HEADER = "(order_id IS NULL OR order_id = '' OR starts_with(order_id, 'order_'))"


def _run_firsts(table: str, keys: list[str], fields: list[str], where: str = "TRUE") -> str:
    """First record of each exact key within each run, with its raw hash."""
    return (
        f"SELECT *, {md5_raw(fields, 'None')} AS md5_hash FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY load_batch, {', '.join(keys)} ORDER BY arrival_no) AS _rk FROM {table} "
        f"WHERE {where}) WHERE _rk = 1"
    )


PROMOTE_ORDERS_TO_FINAL_SQL = (
    f"WITH s AS ({_run_firsts('raw_orders', ['order_id'], _ORDER_FIELDS)}), "
    "r AS (SELECT *, dense_rank() OVER (PARTITION BY order_id ORDER BY load_batch) AS _n FROM s) "
    "SELECT load_batch, order_id, arrival_no, CASE WHEN _n = 1 THEN 'final' WHEN _n = 2 THEN 'archive' "
    "ELSE 'skip' END AS route FROM r"
)


def _promote_by_content_sql(table: str, keys: list[str], fields: list[str], where: str) -> str:
    pair = " AND ".join(f"s.{k} IS NOT DISTINCT FROM f.{k}" for k in keys)
    return (
        f"WITH s AS ({_run_firsts(table, keys, fields, where)}), "
        f"f AS (SELECT * FROM (SELECT {', '.join(keys)}, load_batch AS first_run, md5_hash AS first_hash, "
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY load_batch) AS _r FROM s) WHERE _r = 1), "
        f"j AS (SELECT s.*, f.first_run, f.first_hash FROM s JOIN f ON {pair}), "
        "a AS (SELECT *, row_number() OVER (PARTITION BY md5_hash, load_batch > first_run AND md5_hash = first_hash "
        "ORDER BY load_batch) AS _a FROM j) "
        f"SELECT load_batch, {', '.join(keys)}, arrival_no, md5_hash, CASE WHEN load_batch = first_run THEN 'final' "
        "WHEN md5_hash = first_hash THEN CASE WHEN _a = 1 THEN 'archive' ELSE 'skip' END ELSE 'drop' END AS route "
        "FROM a"
    )


PROMOTE_ORDER_ITEMS_TO_FINAL_SQL = _promote_by_content_sql(
    "raw_order_items", ["order_id", "order_item_id"], ORDER_ITEMS.business_columns, f"NOT {_HEADER}"
)
PROMOTE_PAYMENTS_TO_FINAL_SQL = _promote_by_content_sql(
    "raw_payments", ["order_id", "payment_sequential"], PAYMENTS.business_columns, "TRUE"
)

_FEEDBACK_STAGE = (
    f"SELECT feedback_id, arrival_no, load_batch, {md5_raw(_FEEDBACK_CONTENT, 'None')} AS md5_hash FROM "
    "(SELECT *, row_number() OVER (PARTITION BY feedback_id ORDER BY load_batch, arrival_no) AS _r "
    "FROM raw_feedback) WHERE _r = 1"
)

PROMOTE_FEEDBACK_TO_FINAL_SQL = (
    f"SELECT feedback_id, arrival_no, md5_hash, CASE WHEN count(*) OVER (PARTITION BY md5_hash) > 1 "
    f"THEN 'archive' ELSE 'final' END AS route FROM ({_FEEDBACK_STAGE})"
)

_FEEDBACK_RUN_FIRSTS = _run_firsts("raw_feedback", ["feedback_id"], _FEEDBACK_CONTENT)

PROMOTE_FEEDBACK_NEW_HASH_SQL = (
    f"WITH s AS ({_FEEDBACK_RUN_FIRSTS}), h AS (SELECT md5_hash, min(load_batch) AS fr FROM s GROUP BY 1) "
    "SELECT s.load_batch, s.feedback_id, s.arrival_no, s.md5_hash FROM s JOIN h "
    "ON s.md5_hash = h.md5_hash AND s.load_batch = h.fr"
)

ARCHIVE_REKEYED_FEEDBACK_SQL = (
    f"WITH s AS ({_FEEDBACK_RUN_FIRSTS}), h AS (SELECT md5_hash, min(load_batch) AS fr FROM s GROUP BY 1), "
    "ins AS (SELECT s.* FROM s JOIN h ON s.md5_hash = h.md5_hash AND s.load_batch = h.fr), "
    "c AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM ins WHERE ins.feedback_id = s.feedback_id "
    "AND ins.load_batch <= s.load_batch)), "
    "p AS (SELECT *, row_number() OVER (PARTITION BY md5_hash ORDER BY load_batch, arrival_no) AS _p FROM c) "
    "SELECT load_batch, feedback_id, arrival_no, md5_hash FROM p WHERE _p = 1"
)

PROMOTE_AFTER_UPGRADE_NOT_IN_SQL = (
    "WITH first_run AS (SELECT min(load_batch) AS r FROM raw_feedback), "
    f"c AS (SELECT feedback_id, arrival_no, {md5_raw(_FEEDBACK_CONTENT, 'None')} AS md5_hash FROM "
    "(SELECT *, row_number() OVER (PARTITION BY feedback_id ORDER BY load_batch, arrival_no) AS _r "
    "FROM raw_feedback WHERE load_batch <> (SELECT r FROM first_run)) WHERE _r = 1) "
    "SELECT feedback_id, arrival_no, md5_hash FROM c WHERE md5_hash NOT IN "
    "(SELECT CAST(NULL AS VARCHAR) FROM raw_feedback WHERE load_batch = (SELECT r FROM first_run))"
)

REFERENCE_SQL.update(
    {
        "promote_orders_to_final": PROMOTE_ORDERS_TO_FINAL_SQL,
        "promote_order_items_to_final": PROMOTE_ORDER_ITEMS_TO_FINAL_SQL,
        "promote_payments_to_final": PROMOTE_PAYMENTS_TO_FINAL_SQL,
        "promote_feedback_to_final": PROMOTE_FEEDBACK_TO_FINAL_SQL,
        "promote_feedback_new_hash": PROMOTE_FEEDBACK_NEW_HASH_SQL,
        "archive_rekeyed_feedback": ARCHIVE_REKEYED_FEEDBACK_SQL,
        "promote_after_upgrade_not_in": PROMOTE_AFTER_UPGRADE_NOT_IN_SQL,
    }
)

_ITEM_AMOUNTS = dimension_sql(exact_amounts(ORDER_ITEMS))
_PAYMENT_AMOUNTS = dimension_sql(exact_amounts(PAYMENTS))

PAYMENT_RECONCILIATION_SQL = (
    f"WITH i AS (SELECT order_id, count(*) AS lines, sum(price + shipping_cost) AS billed FROM ({_ITEM_AMOUNTS}) "
    "WHERE order_id IS NOT NULL GROUP BY 1), "
    f"p AS (SELECT order_id, count(*) AS payments, sum(payment_value) AS paid FROM ({_PAYMENT_AMOUNTS}) "
    "WHERE order_id IS NOT NULL GROUP BY 1) "
    "SELECT order_id, coalesce(lines, 0) AS lines, coalesce(payments, 0) AS payments, coalesce(billed, 0)::DOUBLE AS billed, "
    "coalesce(paid, 0)::DOUBLE AS paid, (coalesce(paid, 0) - coalesce(billed, 0))::DOUBLE AS difference "
    "FROM i FULL JOIN p USING (order_id) WHERE coalesce(paid, 0) <> coalesce(billed, 0)"
)

PRODUCTS_BOUGHT_TOGETHER_SQL = with_dims("dim_order_items") + (
    ", b AS (SELECT DISTINCT order_id, product_id FROM dim_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL), "
    "s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1), "
    "p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders FROM b x JOIN b y "
    "ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2) "
    "SELECT product_a, product_b, orders, sa.n AS orders_a, sb.n AS orders_b, "
    "orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (sa.n::DOUBLE * sb.n) AS lift "
    "FROM p JOIN s sa ON sa.product_id = product_a JOIN s sb ON sb.product_id = product_b"
)

CUSTOMER_RFM_SCORES_SQL = with_dims("dim_orders") + (
    f", p AS (SELECT order_id, sum(payment_value) AS paid FROM ({_PAYMENT_AMOUNTS}) GROUP BY 1), "
    "c AS (SELECT user_name, max(order_date) AS last_order, count(*) AS orders, coalesce(sum(paid), 0) AS paid "
    "FROM dim_orders LEFT JOIN p USING (order_id) WHERE user_name IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) "
    "SELECT user_name, last_order, orders, paid::DOUBLE AS paid, "
    + ", ".join(
        f"(1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // (SELECT count(*) FROM c))::INTEGER AS {score}_score"
        for value, score in (("last_order", "recency"), ("orders", "frequency"), ("paid", "monetary"))
    )
    + " FROM c"
)

ORDER_HISTORY_SQL = (
    f"WITH r AS (SELECT *, {text('order_id')} AS _id, {md5_normalized(ORDERS.business_columns)} AS _content FROM raw_orders), "
    "v AS (SELECT *, lag(_content) OVER (PARTITION BY _id ORDER BY load_batch, arrival_no) AS _before FROM r), "
    "n AS (SELECT *, row_number() OVER w AS version, lead(arrival_no) OVER w AS valid_to_arrival FROM v "
    "WHERE _before IS DISTINCT FROM _content WINDOW w AS (PARTITION BY _id ORDER BY load_batch, arrival_no)) "
    "SELECT _id AS order_id, version::INTEGER AS version, "
    + ", ".join(f"{_TYPED[t](c)} AS {c}" for c, t in ORDERS.columns[1:])
    + ", load_batch AS valid_from_batch, arrival_no AS valid_from_arrival, valid_to_arrival, "
    "valid_to_arrival IS NULL AS is_current FROM n"
)

REFERENCE_SQL.update(
    {
        "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
        "customer_rfm_scores": CUSTOMER_RFM_SCORES_SQL,
        "order_history": ORDER_HISTORY_SQL,
    }
)

_DASHBOARD = {
    "payment_mix": ("payment_type", ["txn_cnt", "pct"]),
    "orders_by_hour": ("hour_of_day", ["orders"]),
    "orders_by_month": ("month_name", ["orders"]),
    "top_routes": ("route", ["orders"]),
    "delivery_by_state": ("customer_state", ["avg_ship_days", "avg_actual_minus_est_days", "pct_late"]),
    "avg_installments": ("NULL", ["avg_installments"]),
    "delay_score_correlation": ("NULL", ["pearson_corr"]),
}
LANDED_FILES_TO_DASHBOARD_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, {label}::VARCHAR AS label, '{m}' AS measure, {m}::DOUBLE AS value FROM ({REFERENCE_SQL[report]})"
    for report, (label, measures) in _DASHBOARD.items()
    for m in measures
)
REFERENCE_SQL["landed_files_to_dashboard"] = LANDED_FILES_TO_DASHBOARD_SQL

FACT_SALES_SQL = with_dims("dim_order_items", "dim_orders", "dim_users", "dim_sellers", "dim_products", "dim_payments", "dim_feedback") + (
    "SELECT i.order_id, order_item_id, i.product_id, i.seller_id, price, shipping_cost, o.user_name, order_status, order_date, "
    "customer_state, seller_state, product_category, "
    "(SELECT sum(payment_value)::DOUBLE FROM dim_payments y WHERE y.order_id = i.order_id) AS order_payment_total, "
    "(SELECT avg(feedback_score)::DOUBLE FROM dim_feedback b WHERE b.order_id = i.order_id) AS order_feedback_score "
    "FROM dim_order_items i LEFT JOIN dim_orders o ON o.order_id = i.order_id LEFT JOIN dim_users u ON u.user_name = o.user_name "
    "LEFT JOIN dim_sellers s ON s.seller_id = i.seller_id LEFT JOIN dim_products p ON p.product_id = i.product_id"
)
REFERENCE_SQL["fact_sales"] = FACT_SALES_SQL


def _dim_runs(name: str) -> str:
    return f"({DIMENSION_SQL[name].replace('SELECT ', 'SELECT load_batch, ', 1)})"


FACT_SALES_INCREMENTAL_SQL = (
    "SELECT f.*, i.load_batch AS created_batch, greatest(i.load_batch, o.load_batch, u.load_batch, s.load_batch, "
    f"p.load_batch, y.run, b.run) AS refreshed_batch FROM ({REFERENCE_SQL['fact_sales']}) f "
    f"JOIN {_dim_runs('dim_order_items')} i ON f.order_id IS NOT DISTINCT FROM i.order_id AND f.order_item_id = i.order_item_id "
    f"LEFT JOIN {_dim_runs('dim_orders')} o ON o.order_id = f.order_id "
    f"LEFT JOIN {_dim_runs('dim_users')} u ON u.user_name = o.user_name "
    f"LEFT JOIN {_dim_runs('dim_sellers')} s ON s.seller_id = f.seller_id "
    f"LEFT JOIN {_dim_runs('dim_products')} p ON p.product_id = f.product_id "
    f"LEFT JOIN (SELECT order_id, max(load_batch) AS run FROM {_dim_runs('dim_payments')} GROUP BY 1) y ON y.order_id = f.order_id "
    f"LEFT JOIN (SELECT order_id, max(load_batch) AS run FROM {_dim_runs('dim_feedback')} GROUP BY 1) b ON b.order_id = f.order_id"
)
REFERENCE_SQL["fact_sales_incremental"] = FACT_SALES_INCREMENTAL_SQL

SALES_CUBE_SQL = with_dims("dim_orders", "dim_users", "dim_products") + (
    "SELECT date_trunc('month', order_date)::DATE AS order_month, product_category, customer_state, "
    "grouping(date_trunc('month', order_date)::DATE) = 1 AS all_months, grouping(product_category) = 1 AS all_categories, "
    "grouping(customer_state) = 1 AS all_states, count(*) AS lines, count(DISTINCT i.order_id) AS orders, "
    "sum(price)::DOUBLE AS revenue, sum(shipping_cost)::DOUBLE AS freight "
    f"FROM ({_ITEM_AMOUNTS}) i JOIN dim_orders o ON o.order_id = i.order_id LEFT JOIN dim_users u ON u.user_name = o.user_name "
    "LEFT JOIN dim_products p ON p.product_id = i.product_id WHERE order_date IS NOT NULL "
    "GROUP BY CUBE (date_trunc('month', order_date)::DATE, product_category, customer_state)"
)


def _versions(spec: DatasetSpec, value: str) -> str:
    key = spec.keys[0]
    return (
        f"(WITH r AS (SELECT *, {text(key)} AS _id, {md5_normalized(spec.business_columns)} AS _content FROM {spec.raw_table}), "
        "v AS (SELECT *, lag(_content) OVER (PARTITION BY _id ORDER BY load_batch, arrival_no) AS _before FROM r) "
        f"SELECT _id, {text(value)} AS {value}, load_batch, row_number() OVER (PARTITION BY _id ORDER BY load_batch, arrival_no)::INTEGER "
        "AS version FROM v WHERE _before IS DISTINCT FROM _content)"
    )


def _known(spec: DatasetSpec, value: str, key: str) -> str:
    """Number and value of the version in force in the line's run, as a list of at most one row."""
    return (
        f"(SELECT arg_max({{'version': version, 'value': {value}}}, CASE WHEN v.load_batch <= l.load_batch THEN version ELSE -version END) "
        f"FROM {_versions(spec, value)} v WHERE v._id = l.{key})"
    )


FACT_SALES_POINT_IN_TIME_SQL = with_dims("dim_orders") + (
    f", l AS (SELECT i.*, o.user_name FROM {_dim_runs('dim_order_items')} i LEFT JOIN dim_orders o ON o.order_id = i.order_id), "
    f"k AS (SELECT l.*, {_known(USERS, 'customer_state', 'user_name')} AS u, {_known(SELLERS, 'seller_state', 'seller_id')} AS s, "
    f"{_known(PRODUCTS, 'product_category', 'product_id')} AS p FROM l) "
    "SELECT order_id, order_item_id, product_id, seller_id, price, user_name, u.version AS user_version, s.version AS seller_version, "
    "p.version AS product_version, u.value AS customer_state, s.value AS seller_state, p.value AS product_category FROM k"
)
REFERENCE_SQL |= {"sales_cube": SALES_CUBE_SQL, "fact_sales_point_in_time": FACT_SALES_POINT_IN_TIME_SQL}
