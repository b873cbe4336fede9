"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each query reads the raw tables as views under their own names and restates a job's rules
in plain SQL: tokens nulled, source order as the scan order of each view, keep-first by that
order, text and timestamp cleaning with regular expressions. Where a job's output schema
rests on the timestamp vote, the SQL names the voted columns for these tables.
"""

from __future__ import annotations

from tidyload.functions.text import NULL_TOKENS
from tidyload.plans.spec import SOURCE_SCHEMAS


def _columns(table: str) -> list[tuple[str, str]]:
    out = []
    for part in SOURCE_SCHEMAS[table].split(","):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return out


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


TOKEN_LIST = ", ".join(_q(t) for t in NULL_TOKENS)
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+"
CASED = r"\p{Lu}\p{Ll}\p{Lt}ªº"
TS_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + WS + r"([0-9]{1,2}):([0-9]{1,2})$"


def staged(table: str) -> str:
    """The staged table: tokens nulled in string columns, ``_ord`` = scan position."""
    cols = []
    for name, typ in _columns(table):
        if typ == "string":
            cols.append(f"CASE WHEN {name} IN ({TOKEN_LIST}) THEN NULL ELSE {name} END AS {name}")
        else:
            cols.append(name)
    return f"SELECT {', '.join(cols)}, row_number() OVER () - 1 AS _ord FROM {table}"


def parse_ts(c: str) -> str:
    g = [f"CAST(regexp_extract({c}, '{TS_RE}', {i}) AS INTEGER)" for i in range(1, 6)]
    return (
        f"CASE WHEN regexp_matches({c}, '{TS_RE}') THEN "
        f"try_strptime(printf('%04d-%02d-%02d %02d:%02d', {g[2]}, {g[0]}, {g[1]}, {g[3]}, {g[4]}), "
        f"'%Y-%m-%d %H:%M') END"
    )


def norm(c: str) -> str:
    squeezed = f"trim(regexp_replace(lower({c}), '{WS}', ' ', 'g'))"
    runs = f"regexp_extract_all({squeezed}, '[{CASED}]+|[^{CASED}]+')"
    first = "CASE WHEN r[1] = 'ß' THEN 'Ss' ELSE upper(r[1]) END"
    fn = f"lambda r: CASE WHEN regexp_matches(r, '^[{CASED}]') THEN {first} || r[2:] ELSE r END"
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform({runs}, {fn}), '') END"


def int_value(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS BIGINT) END"


def first_per(table: str, keys: list[str], src: str | None = None) -> str:
    src = src or f"({staged(table)})"
    return f"SELECT * FROM {src} s QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY _ord) = 1"


def rank_map(table: str, key: str) -> str:
    """natural_key, surrogate_id: rank of first appearance from 0."""
    return (
        f"SELECT {key} AS natural_key, row_number() OVER (ORDER BY min(_ord)) - 1 AS surrogate_id "
        f"FROM ({staged(table)}) GROUP BY {key}"
    )


def _not_null(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


ORDER_TS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

STAGE_SOURCES_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_staged, "
    + " + ".join(
        [f"count(*) FILTER (WHERE {n} IN ({TOKEN_LIST}))" for n, ty in _columns(t) if ty == "string"]
    )
    + f" AS tokens_nulled FROM {t}"
    for t in SOURCE_SCHEMAS
)

FIRST_ORDER_LINES_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, "
    f"ingest_ts FROM ({first_per('src_order_items', ['order_id', 'order_item_id'])})"
)

DISTINCT_PAYMENTS_SQL = (
    "SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value "
    f"FROM ({staged('src_order_payments')})"
)

FILLED_PRODUCTS_SQL = (
    "SELECT product_id, coalesce(product_category_name, 'N/A') AS product_category_name, "
    "product_name_length, product_description_length, product_photos_qty, "
    "coalesce(product_weight_g, 0) AS product_weight_g, product_length_cm, product_height_cm, "
    f"product_width_cm FROM ({staged('src_products')})"
)

COMPLETE_REVIEWS_SQL = (
    "SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, "
    f"review_creation_date, review_answer_timestamp FROM ({staged('src_order_reviews')}) WHERE "
    + _not_null([n for n, _ in _columns("src_order_reviews")])
)


def _null_profile_part(t: str) -> str:
    parts = []
    for i, (n, ty) in enumerate(_columns(t)):
        cond = f"{n} IS NULL" + (f" OR isnan({n})" if ty == "double" else "")
        parts.append(
            f"SELECT '{t}' AS table_name, '{n}' AS column_name, {i + 1} AS column_position, "
            f"count(*) FILTER (WHERE {cond}) AS null_count FROM ({staged(t)})"
        )
    return " UNION ALL ".join(parts)


COLUMNS_WITH_NULLS_SQL = (
    "SELECT * FROM (" + " UNION ALL ".join(_null_profile_part(t) for t in SOURCE_SCHEMAS) + ") WHERE null_count > 0"
)

SORTED_CATEGORIES_SQL = (
    "SELECT row_number() OVER (ORDER BY product_category_name COLLATE \"C\" ASC NULLS LAST) AS position, "
    f"product_category_name FROM (SELECT DISTINCT product_category_name FROM ({staged('src_products')}))"
)

ORDER_KEY_RANKS_SQL = (
    "SELECT order_id AS natural_key, row_number() OVER (ORDER BY min(_ord)) - 1 AS surrogate_id FROM "
    f"({first_per('src_orders', ['order_id', 'customer_id'])}) GROUP BY order_id"
)

LINES_WITH_PARENTS_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, "
    f"ingest_ts FROM ({staged('src_order_items')}) i "
    f"WHERE order_id IN (SELECT order_id FROM ({staged('src_orders')}) WHERE order_id IS NOT NULL) "
    f"AND product_id IN (SELECT product_id FROM ({staged('src_products')}) WHERE product_id IS NOT NULL) "
    f"AND seller_id IN (SELECT seller_id FROM ({staged('src_sellers')}) WHERE seller_id IS NOT NULL)"
)

ORDERS_WITH_TWO_CUSTOMERS_SQL = (
    "SELECT order_id, count(*) AS customer_count FROM "
    f"({first_per('src_orders', ['order_id', 'customer_id'])}) GROUP BY order_id HAVING count(*) >= 2"
)

DISTINCT_TIMESTAMP_TEXTS_SQL = (
    "SELECT raw_text, " + parse_ts("raw_text") + " AS parsed FROM (SELECT DISTINCT raw_text FROM ("
    + " UNION ALL ".join(
        [f"SELECT {c} AS raw_text FROM ({staged('src_orders')})" for c in ORDER_TS]
        + [f"SELECT shipping_limit_date AS raw_text FROM ({staged('src_order_items')})"]
        + [f"SELECT {c} AS raw_text FROM ({staged('src_order_reviews')})" for c in ("review_creation_date", "review_answer_timestamp")]
    )
    + ") WHERE raw_text IS NOT NULL)"
)

DISTINCT_NORMALIZED_TEXTS_SQL = (
    "SELECT raw_text, " + norm("raw_text") + " AS normalized FROM (SELECT DISTINCT raw_text FROM ("
    + " UNION ALL ".join(
        [
            f"SELECT customer_city AS raw_text FROM ({staged('src_customers')})",
            f"SELECT seller_city AS raw_text FROM ({staged('src_sellers')})",
            f"SELECT geolocation_city AS raw_text FROM ({staged('src_geolocation')})",
            f"SELECT review_comment_message AS raw_text FROM ({staged('src_order_reviews')})",
        ]
    )
    + ") WHERE raw_text IS NOT NULL)"
)

CLEANED_ORDERS_SQL = (
    f"SELECT {norm('order_id')} AS order_id, {norm('customer_id')} AS customer_id, "
    f"{norm('order_status')} AS order_status, "
    + ", ".join(f"{parse_ts(c)} AS {c}" for c in ORDER_TS)
    + f", ingest_ts FROM ({staged('src_orders')})"
)

PINNED_CLEAN_ORDERS_SQL = (
    f"SELECT order_id, customer_id, {norm('order_status')} AS order_status, "
    + ", ".join(f"{parse_ts(c)} AS {c}" for c in ORDER_TS)
    + f", ingest_ts FROM ({staged('src_orders')})"
)

LATEST_ORDERS_IDS_SQL = (
    "SELECT natural_key, surrogate_id FROM key_registry WHERE entity = 'order' AND natural_key IN "
    "(SELECT order_id FROM src_orders WHERE ingest_ts = (SELECT max(ingest_ts) FROM src_orders))"
)

_ORDER_STATE = ", ".join(["customer_id", "order_status", *ORDER_TS])
ORDER_VERSIONS_SQL = (
    f"WITH c AS (SELECT order_id, customer_id, {norm('order_status')} AS order_status, "
    + ", ".join(f"{parse_ts(c)} AS {c}" for c in ORDER_TS)
    + f", ingest_ts, _ord FROM ({staged('src_orders')})), "
    "l AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id, ingest_ts ORDER BY _ord DESC) = 1), "
    f"b AS (SELECT *, row({_ORDER_STATE}) AS state, lag(row({_ORDER_STATE})) OVER w AS earlier, "
    "row_number() OVER w AS n FROM l WINDOW w AS (PARTITION BY order_id ORDER BY ingest_ts)) "
    f"SELECT order_id, {_ORDER_STATE}, ingest_ts AS valid_from, "
    "lead(ingest_ts) OVER (PARTITION BY order_id ORDER BY ingest_ts) AS valid_to "
    "FROM b WHERE n = 1 OR state IS DISTINCT FROM earlier"
)

_MEASURES = [
    "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
]


def _alone(src: str, cols: list[str]) -> str:
    """Rows of ``src`` whose ``cols`` are non-null and held by no other row."""
    return f"SELECT * FROM ({src}) WHERE {_not_null(cols)} QUALIFY count(*) OVER (PARTITION BY {', '.join(cols)}) = 1"


_KEYED_TIMES = [ORDER_TS[0], ORDER_TS[1], ORDER_TS[3]]
_TIMED_ORDERS = (
    "SELECT order_id AS o, customer_id AS c, " + ", ".join(f"{parse_ts(c)} AS {c}" for c in _KEYED_TIMES)
    + f" FROM ({first_per('src_orders', ['order_id'])})"
)
RECOVERED_KEYS_SQL = (
    f"WITH m AS (SELECT * FROM ({_alone('FROM dw_orders', _KEYED_TIMES)}) JOIN ({_alone(_TIMED_ORDERS, _KEYED_TIMES)}) "
    f"USING ({', '.join(_KEYED_TIMES)})), "
    f"mp AS (SELECT d.product_id AS i, s.product_id AS k FROM ({_alone('FROM dw_products', _MEASURES)}) d JOIN "
    f"({_alone(first_per('src_products', ['product_id']), _MEASURES)}) s USING ({', '.join(_MEASURES)})), "
    "ml AS (SELECT d.product_id AS pi, d.seller_id AS si, s.product_id AS pk, s.seller_id AS sk "
    "FROM dw_order_items d JOIN m ON d.order_id = m.order_id "
    f"JOIN ({first_per('src_order_items', ['order_id', 'order_item_id'])}) s "
    "ON s.order_id = m.o AND s.order_item_id = d.order_item_id), "
    "p AS (SELECT 'order' AS entity, o AS k, order_id AS i FROM m "
    "UNION ALL SELECT 'customer', c, customer_id FROM m WHERE c IN (SELECT customer_id FROM src_customers) "
    "UNION ALL SELECT 'product', k, i FROM mp "
    "UNION ALL SELECT 'product', pk, pi FROM ml WHERE pk IN (SELECT product_id FROM src_products) "
    "UNION ALL SELECT 'seller', sk, si FROM ml WHERE sk IN (SELECT seller_id FROM src_sellers) "
    "UNION ALL SELECT 'review', r.review_id, d.review_id FROM dw_order_reviews d JOIN m ON d.order_id = m.order_id "
    "JOIN (SELECT DISTINCT order_id, review_id FROM src_order_reviews) r ON r.order_id = m.o), "
    "v AS (SELECT entity, k, i, count(*) AS n FROM p GROUP BY ALL) "
    "SELECT entity, k AS natural_key, i AS surrogate_id FROM v WHERE NOT EXISTS (FROM v r WHERE r.entity = v.entity "
    "AND ((r.k = v.k) <> (r.i = v.i)) AND r.n >= v.n)"
)

UNPARSEABLE_ORDERS_SQL = (
    "SELECT order_id, customer_id, order_status, " + ", ".join(ORDER_TS) + ", ingest_ts, reason FROM ("
    "SELECT *, CASE "
    f"WHEN ({parse_ts('order_purchase_timestamp')}) IS NULL THEN 'order_purchase_timestamp' "
    + " ".join(
        f"WHEN {c} IS NOT NULL AND ({parse_ts(c)}) IS NULL THEN '{c}'" for c in ORDER_TS[1:]
    )
    + f" END AS reason FROM ({staged('src_orders')})) WHERE reason IS NOT NULL"
)

# ----------------------------------------------------------------------------- transforms
CUSTOMER_MAP = rank_map("src_customers", "customer_id")
ORDER_MAP = rank_map("src_orders", "order_id")
PRODUCT_MAP = rank_map("src_products", "product_id")
SELLER_MAP = rank_map("src_sellers", "seller_id")
REVIEW_MAP = rank_map("src_order_reviews", "review_id")

CLEAN_CUSTOMERS_SQL = (
    "SELECT * FROM (SELECT m.surrogate_id AS customer_id, "
    f"{norm('c.customer_unique_id')} AS customer_unique_id, "
    f"{int_value('c.customer_zip_code_prefix')} AS customer_zip_code_prefix, "
    f"{norm('c.customer_city')} AS customer_city, {norm('c.customer_state')} AS customer_state "
    f"FROM ({first_per('src_customers', ['customer_id'])}) c LEFT JOIN ({CUSTOMER_MAP}) m "
    "ON c.customer_id = m.natural_key) WHERE "
    + _not_null(["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"])
)

_ORDER_COLS = ["order_id", "customer_id", "order_status", *ORDER_TS, "ingest_ts"]
CLEAN_ORDERS_SQL = (
    "SELECT * FROM (SELECT om.surrogate_id AS order_id, cm.surrogate_id AS customer_id, "
    f"{norm('o.order_status')} AS order_status, "
    + ", ".join(f"{parse_ts('o.' + c)} AS {c}" for c in ORDER_TS)
    + f", o.ingest_ts FROM ({first_per('src_orders', ['order_id', 'customer_id'])}) o "
    f"LEFT JOIN ({ORDER_MAP}) om ON o.order_id = om.natural_key "
    f"LEFT JOIN ({CUSTOMER_MAP}) cm ON o.customer_id = cm.natural_key) WHERE "
    + _not_null(_ORDER_COLS)
)

_ITEM_COLS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value", "ingest_ts"]
CLEAN_ORDER_LINES_SQL = (
    "SELECT * FROM (SELECT om.surrogate_id AS order_id, i.order_item_id, pm.surrogate_id AS product_id, "
    f"sm.surrogate_id AS seller_id, {parse_ts('i.shipping_limit_date')} AS shipping_limit_date, "
    f"i.price, i.freight_value, i.ingest_ts FROM ({first_per('src_order_items', ['order_id', 'order_item_id'])}) i "
    f"LEFT JOIN ({ORDER_MAP}) om ON i.order_id = om.natural_key "
    f"LEFT JOIN ({PRODUCT_MAP}) pm ON i.product_id = pm.natural_key "
    f"LEFT JOIN ({SELLER_MAP}) sm ON i.seller_id = sm.natural_key) WHERE "
    + _not_null(_ITEM_COLS)
)

CLEAN_PAYMENTS_SQL = (
    "SELECT DISTINCT * FROM (SELECT om.surrogate_id AS order_id, p.payment_sequential, "
    f"{norm('p.payment_type')} AS payment_type, p.payment_installments, p.payment_value "
    f"FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value "
    f"FROM ({staged('src_order_payments')})) p LEFT JOIN ({ORDER_MAP}) om ON p.order_id = om.natural_key) WHERE "
    + _not_null(["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"])
    + " AND NOT isnan(payment_value)"
)

_REVIEW_COLS = ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp"]
CLEAN_REVIEWS_SQL = (
    "SELECT * FROM (SELECT rm.surrogate_id AS review_id, om.surrogate_id AS order_id, r.review_score, "
    f"{norm('r.review_comment_title')} AS review_comment_title, "
    f"{norm('r.review_comment_message')} AS review_comment_message, "
    f"{parse_ts('r.review_creation_date')} AS review_creation_date, "
    f"{parse_ts('r.review_answer_timestamp')} AS review_answer_timestamp "
    f"FROM ({first_per('src_order_reviews', ['review_id'])}) r "
    f"LEFT JOIN ({REVIEW_MAP}) rm ON r.review_id = rm.natural_key "
    f"LEFT JOIN ({ORDER_MAP}) om ON r.order_id = om.natural_key) WHERE "
    + _not_null(_REVIEW_COLS)
)

_PRODUCT_COLS = [n for n, _ in _columns("src_products")]
CLEAN_PRODUCTS_SQL = (
    "SELECT * FROM (SELECT m.surrogate_id AS product_id, "
    + norm("coalesce(p.product_category_name, 'N/A')") + " AS product_category_name, "
    "p.product_name_length, p.product_description_length, p.product_photos_qty, "
    "coalesce(p.product_weight_g, 0) AS product_weight_g, p.product_length_cm, p.product_height_cm, "
    f"p.product_width_cm FROM ({first_per('src_products', ['product_id'])}) p "
    f"LEFT JOIN ({PRODUCT_MAP}) m ON p.product_id = m.natural_key) WHERE "
    + _not_null(_PRODUCT_COLS)
    + " AND NOT (isnan(product_weight_g) OR isnan(product_length_cm) OR isnan(product_height_cm) OR isnan(product_width_cm))"
)

CLEAN_SELLERS_SQL = (
    "SELECT * FROM (SELECT m.surrogate_id AS seller_id, "
    f"{norm('s.seller_zip_code_prefix')} AS seller_zip_code_prefix, "
    + norm("coalesce(s.seller_city, 'N/A')") + " AS seller_city, "
    + norm("coalesce(s.seller_state, 'N/A')") + " AS seller_state "
    f"FROM ({first_per('src_sellers', ['seller_id'])}) s LEFT JOIN ({SELLER_MAP}) m ON s.seller_id = m.natural_key) "
    "WHERE " + _not_null(["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"])
)

_GEO_STAGED = (
    f"(SELECT * REPLACE ({int_value('geolocation_zip_code_prefix')} AS geolocation_zip_code_prefix) "
    f"FROM ({staged('src_geolocation')}))"
)
CLEAN_GEOLOCATION_SQL = (
    "SELECT * FROM (SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, "
    f"{norm('geolocation_city')} AS geolocation_city, {norm('geolocation_state')} AS geolocation_state "
    f"FROM ({first_per('src_geolocation', ['geolocation_zip_code_prefix'], _GEO_STAGED)})) WHERE "
    + _not_null(["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"])
    + " AND NOT (isnan(geolocation_lat) OR isnan(geolocation_lng))"
)

# ----------------------------------------------------------------------------- registry and loads
_ENTITY_KEYS = {
    "customer": ("src_customers", "customer_id"),
    "order": ("src_orders", "order_id"),
    "product": ("src_products", "product_id"),
    "seller": ("src_sellers", "seller_id"),
    "review": ("src_order_reviews", "review_id"),
}


def _today_keys(entity: str) -> str:
    t, c = _ENTITY_KEYS[entity]
    return f"SELECT '{entity}' AS entity, {c} AS natural_key, min(_ord) AS _first FROM ({staged(t)}) GROUP BY {c}"


def extended_registry(entities: list[str]) -> str:
    """entity, natural_key, surrogate_id, is_new for the given entities."""
    today = " UNION ALL ".join(_today_keys(e) for e in entities)
    ents = ", ".join(_q(e) for e in entities)
    return (
        f"WITH reg AS (SELECT DISTINCT entity, natural_key, surrogate_id FROM key_registry WHERE entity IN ({ents})), "
        f"today AS ({today}), "
        "mx AS (SELECT entity, max(surrogate_id) AS m FROM reg GROUP BY entity), "
        "new AS (SELECT t.entity, t.natural_key, coalesce(mx.m, -1) + row_number() OVER "
        "(PARTITION BY t.entity ORDER BY t._first) AS surrogate_id FROM today t LEFT JOIN mx ON t.entity = mx.entity "
        "WHERE NOT EXISTS (SELECT 1 FROM reg r WHERE r.entity = t.entity AND r.natural_key = t.natural_key)) "
        "SELECT entity, natural_key, surrogate_id, false AS is_new FROM reg "
        "UNION ALL SELECT entity, natural_key, surrogate_id, true AS is_new FROM new"
    )


EXTENDED_REGISTRY_SQL = extended_registry(list(_ENTITY_KEYS))


def _registry_map(entity: str) -> str:
    return (
        f"SELECT natural_key, surrogate_id FROM ({extended_registry([entity])}) WHERE entity = '{entity}'"
    )


REGISTRY_IDS_FOR_LINES_SQL = (
    f"SELECT om.surrogate_id AS order_id, i.order_item_id, pm.surrogate_id AS product_id, "
    f"sm.surrogate_id AS seller_id, i.shipping_limit_date, i.price, i.freight_value, i.ingest_ts "
    f"FROM ({staged('src_order_items')}) i "
    f"LEFT JOIN ({_registry_map('order')}) om ON i.order_id = om.natural_key "
    f"LEFT JOIN ({_registry_map('product')}) pm ON i.product_id = pm.natural_key "
    f"LEFT JOIN ({_registry_map('seller')}) sm ON i.seller_id = sm.natural_key"
)

UNREGISTERED_CUSTOMERS_SQL = (
    "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state "
    f"FROM ({first_per('src_customers', ['customer_id'])}) c WHERE customer_id NOT IN "
    "(SELECT natural_key FROM key_registry WHERE entity = 'customer')"
)

TODAY_ORDERS_WITH_REGISTRY_IDS = (
    "SELECT * FROM (SELECT om.surrogate_id AS order_id, cm.surrogate_id AS customer_id, "
    f"{norm('o.order_status')} AS order_status, "
    + ", ".join(f"{parse_ts('o.' + c)} AS {c}" for c in ORDER_TS)
    + f", o.ingest_ts FROM ({first_per('src_orders', ['order_id', 'customer_id'])}) o "
    f"LEFT JOIN ({_registry_map('order')}) om ON o.order_id = om.natural_key "
    f"LEFT JOIN ({_registry_map('customer')}) cm ON o.customer_id = cm.natural_key) WHERE "
    + _not_null(_ORDER_COLS)
)

_DW_COLS = ", ".join(["order_id", "customer_id", "order_status", *ORDER_TS])

NEW_WAREHOUSE_ORDERS_SQL = (
    f"SELECT {_DW_COLS} FROM ({TODAY_ORDERS_WITH_REGISTRY_IDS}) t "
    "WHERE NOT EXISTS (SELECT 1 FROM dw_orders d WHERE d.order_id = t.order_id)"
)

NOTHING_TO_RELOAD_SQL = f"SELECT {_DW_COLS} FROM ({NEW_WAREHOUSE_ORDERS_SQL}) WHERE false"

WAREHOUSE_AFTER_LOAD_SQL = f"SELECT {_DW_COLS} FROM dw_orders UNION ALL {NEW_WAREHOUSE_ORDERS_SQL}"

WAREHOUSE_AFTER_UPSERT_SQL = (
    f"SELECT {_DW_COLS} FROM dw_orders d WHERE d.order_id NOT IN "
    f"(SELECT order_id FROM ({TODAY_ORDERS_WITH_REGISTRY_IDS})) "
    f"UNION ALL SELECT {_DW_COLS} FROM ({TODAY_ORDERS_WITH_REGISTRY_IDS})"
)

ORDERS_ALREADY_HELD_SQL = (
    f"SELECT * FROM ({TODAY_ORDERS_WITH_REGISTRY_IDS}) t "
    "WHERE EXISTS (SELECT 1 FROM dw_orders d WHERE d.order_id = t.order_id)"
)

ORDERS_CHANGED_SINCE_LOAD_SQL = (
    f"SELECT * FROM ({TODAY_ORDERS_WITH_REGISTRY_IDS}) t WHERE EXISTS (SELECT 1 FROM dw_orders d "
    "WHERE d.order_id = t.order_id AND NOT (d.customer_id IS NOT DISTINCT FROM t.customer_id "
    "AND d.order_status IS NOT DISTINCT FROM t.order_status "
    + " ".join(f"AND d.{c} IS NOT DISTINCT FROM t.{c}" for c in ORDER_TS)
    + "))"
)

ORDERS_PAIRED_WITH_WAREHOUSE_SQL = (
    "SELECT t.order_id, t.customer_id, t.order_status, "
    + ", ".join(f"t.{c}" for c in ORDER_TS)
    + ", t.ingest_ts, d.customer_id AS customer_id_final, d.order_status AS order_status_final, "
    + ", ".join(f"d.{c} AS {c}_final" for c in ORDER_TS)
    + ", d.loaded_at, CASE WHEN d.order_id IS NULL THEN 'left_only' ELSE 'both' END AS _merge "
    f"FROM ({TODAY_ORDERS_WITH_REGISTRY_IDS}) t LEFT JOIN dw_orders d ON t.order_id IS NOT DISTINCT FROM d.order_id"
)

WAREHOUSE_WITHOUT_CANCELED_SQL = (
    "SELECT * FROM dw_orders WHERE order_id NOT IN (SELECT surrogate_id FROM key_registry r "
    f"WHERE r.entity = 'order' AND r.natural_key IN (SELECT order_id FROM ({staged('src_orders')}) "
    f"WHERE lower(regexp_replace(order_status, '^{WS}|{WS}$', '', 'g')) = 'canceled'))"
)

_TODAY_LINES_WITH_REGISTRY_IDS = (
    "SELECT * FROM (SELECT om.surrogate_id AS order_id, i.order_item_id, pm.surrogate_id AS product_id, "
    f"sm.surrogate_id AS seller_id, {parse_ts('i.shipping_limit_date')} AS shipping_limit_date, "
    f"i.price, i.freight_value, i.ingest_ts, i._ord FROM ({first_per('src_order_items', ['order_id', 'order_item_id'])}) i "
    f"LEFT JOIN ({_registry_map('order')}) om ON i.order_id = om.natural_key "
    f"LEFT JOIN ({_registry_map('product')}) pm ON i.product_id = pm.natural_key "
    f"LEFT JOIN ({_registry_map('seller')}) sm ON i.seller_id = sm.natural_key) WHERE "
    + _not_null(_ITEM_COLS)
)

_NEW_LINES = (
    f"SELECT * FROM ({_TODAY_LINES_WITH_REGISTRY_IDS}) t "
    "WHERE NOT EXISTS (SELECT 1 FROM dw_orders d WHERE d.order_id = t.order_id)"
)

NEW_LINES_TODAY_SQL = f"SELECT {', '.join(_ITEM_COLS)} FROM ({_NEW_LINES})"

NEW_LINES_WITH_IDENTITY_SQL = (
    f"SELECT row_number() OVER (ORDER BY _ord) AS order_index, {', '.join(_ITEM_COLS)} FROM ({_NEW_LINES})"
)

# ----------------------------------------------------------------------------- reports
_LINKS = [
    ("src_orders", "customer_id", "src_customers", "customer_id"),
    ("src_order_items", "order_id", "src_orders", "order_id"),
    ("src_order_items", "product_id", "src_products", "product_id"),
    ("src_order_items", "seller_id", "src_sellers", "seller_id"),
    ("src_order_payments", "order_id", "src_orders", "order_id"),
    ("src_order_reviews", "order_id", "src_orders", "order_id"),
]

LINK_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{ct}' AS child_table, '{c}' AS child_column, '{pt}' AS parent_table, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE p.k IS NULL) AS missing_rows, "
    f"count(DISTINCT CASE WHEN p.k IS NULL THEN ch.{c} END) AS missing_keys "
    f"FROM ({staged(ct)}) ch LEFT JOIN (SELECT DISTINCT {pc} AS k FROM ({staged(pt)}) WHERE {pc} IS NOT NULL) p "
    f"ON ch.{c} = p.k"
    for ct, c, pt, pc in _LINKS
)

_KEY_TEXT = {
    "src_customers": "customer_id",
    "src_orders": "order_id",
    "src_order_items": "CASE WHEN order_id IS NOT NULL AND order_item_id IS NOT NULL THEN order_id || '|' || CAST(order_item_id AS VARCHAR) END",
    "src_products": "product_id",
    "src_sellers": "seller_id",
    "src_order_reviews": "review_id",
    "src_geolocation": f"CAST({int_value('geolocation_zip_code_prefix')} AS VARCHAR)",
}


def _row_struct(t: str) -> str:
    return "(" + ", ".join(n for n, _ in _columns(t)) + ")"


REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS row_count, "
    f"count(DISTINCT {_row_struct(t)}) AS version_count FROM ({staged(t)}) GROUP BY 2 HAVING count(*) >= 2"
    for t, k in _KEY_TEXT.items()
)

REGISTRY_AUDIT_SQL = (
    "WITH present AS (" + " UNION ".join(
        f"SELECT '{e}' AS entity, {c} AS natural_key FROM ({staged(t)}) WHERE {c} IS NOT NULL"
        for e, (t, c) in _ENTITY_KEYS.items()
    ) + "), ids AS (SELECT entity, surrogate_id, count(DISTINCT natural_key) AS holders FROM key_registry "
    "GROUP BY entity, surrogate_id) "
    "SELECT r.entity, count(*) AS keys, (SELECT count(*) FROM ids WHERE ids.entity = r.entity) AS distinct_ids, "
    "(SELECT count(*) FROM ids WHERE ids.entity = r.entity AND holders >= 2) AS reused_ids, "
    "count(*) FILTER (WHERE p.natural_key IS NULL) AS absent_keys, max(r.surrogate_id) AS max_id "
    "FROM key_registry r LEFT JOIN present p ON r.entity = p.entity AND r.natural_key = p.natural_key "
    "GROUP BY r.entity"
)

LATE_ARRIVALS_BY_MONTH_SQL = (
    "WITH f AS (SELECT * FROM (" + staged("src_orders") + ") QUALIFY row_number() OVER "
    "(PARTITION BY order_id ORDER BY ingest_ts, _ord) = 1), "
    f"p AS (SELECT {parse_ts('order_purchase_timestamp')} AS pt, ingest_ts FROM f), "
    "l AS (SELECT strftime(pt, '%Y-%m') AS purchase_month, "
    "epoch_us(ingest_ts) - epoch_us(pt) AS lag_us FROM p) "
    "SELECT purchase_month, count(*) AS orders, count(*) FILTER (WHERE lag_us > 86400000000) AS late_orders, "
    "max(lag_us) / 3600000000.0 AS max_lag_hours FROM l GROUP BY purchase_month"
)

def _quality_part(t: str) -> str:
    cols = [n for n, _ in _columns(t)]
    key = {
        "src_customers": "(customer_id)",
        "src_orders": "(order_id, customer_id)",
        "src_order_items": "(order_id, order_item_id)",
        "src_order_payments": _row_struct(t),
        "src_order_reviews": "(review_id)",
        "src_products": "(product_id)",
        "src_sellers": "(seller_id)",
        "src_geolocation": f"({int_value('geolocation_zip_code_prefix')})",
    }[t]
    incomplete = " OR ".join(
        f"{n} IS NULL" + (f" OR isnan({n})" if ty == "double" else "") for n, ty in _columns(t)
    )
    links = [(c, pt, pc) for ct, c, pt, pc in _LINKS if ct == t]
    if links:
        orphan = " OR ".join(
            f"NOT EXISTS (SELECT 1 FROM ({staged(pt)}) p WHERE p.{pc} = s.{c})" for c, pt, pc in links
        )
    else:
        orphan = "false"
    return (
        f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) - count(DISTINCT {_row_struct(t)}) AS duplicate_rows, "
        f"count(*) - count(DISTINCT {key}) AS repeated_key_rows, "
        f"count(*) FILTER (WHERE {incomplete}) AS incomplete_rows, "
        f"count(*) FILTER (WHERE {orphan}) AS orphan_rows FROM ({staged(t)}) s"
    )


QUALITY_BY_SOURCE_SQL = " UNION ALL ".join(_quality_part(t) for t in SOURCE_SCHEMAS)

DAILY_VOTE_FLIPS_SQL = (
    "WITH s AS (" + staged("src_orders") + "), "
    "w AS (SELECT " + ", ".join(
        [f"count(*) AS rows"] + [f"count({parse_ts(c)}) AS p_{c}" for c in ORDER_TS]
    ) + " FROM s), "
    "d AS (SELECT CAST(ingest_ts AS DATE) AS ingest_date, " + ", ".join(
        [f"count(*) AS rows"] + [f"count({parse_ts(c)}) AS p_{c}" for c in ORDER_TS]
    ) + " FROM s GROUP BY 1) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, d.ingest_date, d.rows, d.p_{c} AS parsed, "
        f"(d.rows > 0 AND 2 * d.p_{c} >= d.rows) AS is_timestamp FROM d, w "
        f"WHERE (d.rows > 0 AND 2 * d.p_{c} >= d.rows) <> (w.rows > 0 AND 2 * w.p_{c} >= w.rows)"
        for c in ORDER_TS
    )
)

RECONCILED_ORDER_KEYS_SQL = (
    "WITH src AS (SELECT order_id AS k FROM (" + staged("src_orders") + ") GROUP BY order_id "
    "HAVING min(ingest_ts) <= (SELECT max(loaded_at) FROM dw_orders)), "
    "wh AS (SELECT DISTINCT natural_key AS k FROM key_registry WHERE entity = 'order' "
    "AND surrogate_id IN (SELECT order_id FROM dw_orders)), "
    "cats AS (SELECT * FROM (VALUES ('in_both'), ('missing_in_warehouse'), ('only_in_warehouse')) v(category)) "
    "SELECT category, CASE category "
    "WHEN 'in_both' THEN (SELECT count(*) FROM src WHERE k IN (SELECT k FROM wh)) "
    "WHEN 'missing_in_warehouse' THEN (SELECT count(*) FROM src WHERE k NOT IN (SELECT k FROM wh)) "
    "ELSE (SELECT count(*) FROM wh WHERE k NOT IN (SELECT k FROM src)) END AS orders FROM cats"
)

CASCADED_ORDER_LINES_SQL = (
    f"SELECT * FROM ({CLEAN_ORDER_LINES_SQL}) i WHERE i.order_id IN (SELECT o.order_id FROM ({CLEAN_ORDERS_SQL}) o "
    f"WHERE o.customer_id IN (SELECT customer_id FROM ({CLEAN_CUSTOMERS_SQL}))) "
    f"AND i.product_id IN (SELECT product_id FROM ({CLEAN_PRODUCTS_SQL})) "
    f"AND i.seller_id IN (SELECT seller_id FROM ({CLEAN_SELLERS_SQL}))"
)


_VOTE_KEYS = {
    "src_customers": ["customer_id"],
    "src_orders": ["order_id", "customer_id"],
    "src_order_items": ["order_id", "order_item_id"],
    "src_order_payments": None,
    "src_order_reviews": ["review_id"],
    "src_products": ["product_id"],
    "src_sellers": ["seller_id"],
    "src_geolocation": ["geolocation_zip_code_prefix"],
}


def _vote_part(t: str) -> str:
    keys = _VOTE_KEYS[t]
    if t == "src_geolocation":
        kept = first_per(t, keys, _GEO_STAGED)
    elif keys is None:
        names = ", ".join(n for n, _ in _columns(t))
        kept = f"SELECT DISTINCT {names} FROM ({staged(t)})"
    else:
        kept = first_per(t, keys)
    cands = [
        n for n, ty in _columns(t)
        if ty == "string" and not n.endswith("_id") and n not in ("customer_zip_code_prefix", "geolocation_zip_code_prefix")
    ]
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count({parse_ts(c)}) AS parsed, "
        f"(count(*) > 0 AND 2 * count({parse_ts(c)}) >= count(*)) AS is_timestamp FROM ({kept})"
        for c in cands
    )


TIMESTAMP_VOTES_SQL = " UNION ALL ".join(p for p in (_vote_part(t) for t in SOURCE_SCHEMAS) if p)


def reference_queries() -> dict[str, str]:
    """Registered query name -> reference SQL."""
    return {
        "stage_sources": STAGE_SOURCES_REPORT_SQL,
        "quarantine_unparseable_rows": UNPARSEABLE_ORDERS_SQL,
        "transform_customers": CLEAN_CUSTOMERS_SQL,
        "transform_orders": CLEAN_ORDERS_SQL,
        "transform_order_items": CLEAN_ORDER_LINES_SQL,
        "transform_order_payments": CLEAN_PAYMENTS_SQL,
        "transform_order_reviews": CLEAN_REVIEWS_SQL,
        "transform_products": CLEAN_PRODUCTS_SQL,
        "transform_sellers": CLEAN_SELLERS_SQL,
        "transform_geolocation": CLEAN_GEOLOCATION_SQL,
        "load_new_orders": NEW_WAREHOUSE_ORDERS_SQL,
        "load_orders_by_bucket": NEW_WAREHOUSE_ORDERS_SQL,
        "rerun_load_noop": NOTHING_TO_RELOAD_SQL,
        "resume_interrupted_load": WAREHOUSE_AFTER_LOAD_SQL,
        "upsert_orders": WAREHOUSE_AFTER_UPSERT_SQL,
        "new_order_items_today": NEW_LINES_TODAY_SQL,
        "append_with_identity": NEW_LINES_WITH_IDENTITY_SQL,
        "match_rows": ORDERS_PAIRED_WITH_WAREHOUSE_SQL,
        "new_rows": UNREGISTERED_CUSTOMERS_SQL,
        "matched_rows": ORDERS_ALREADY_HELD_SQL,
        "changed_rows": ORDERS_CHANGED_SINCE_LOAD_SQL,
        "delete_by_keys": WAREHOUSE_WITHOUT_CANCELED_SQL,
        "null_profile": COLUMNS_WITH_NULLS_SQL,
        "sorted_distinct_categories": SORTED_CATEGORIES_SQL,
        "build_key_map": ORDER_KEY_RANKS_SQL,
        "extend_key_map": EXTENDED_REGISTRY_SQL,
        "registry_lookup_by_group": LATEST_ORDERS_IDS_SQL,
        "apply_key_map": REGISTRY_IDS_FOR_LINES_SQL,
        "drop_orphans": LINES_WITH_PARENTS_SQL,
        "drop_orphans_cascade": CASCADED_ORDER_LINES_SQL,
        "dedup_first": FIRST_ORDER_LINES_SQL,
        "dedup_rows": DISTINCT_PAYMENTS_SQL,
        "fill_nulls": FILLED_PRODUCTS_SQL,
        "drop_incomplete": COMPLETE_REVIEWS_SQL,
        "parse_timestamp": DISTINCT_TIMESTAMP_TEXTS_SQL,
        "normalize_text": DISTINCT_NORMALIZED_TEXTS_SQL,
        "clean_table": CLEANED_ORDERS_SQL,
        "clean_table_pinned": PINNED_CLEAN_ORDERS_SQL,
        "order_history": ORDER_VERSIONS_SQL,
        "recover_key_registry": RECOVERED_KEYS_SQL,
        "data_quality_report": QUALITY_BY_SOURCE_SQL,
        "referential_integrity_audit": LINK_AUDIT_SQL,
        "duplicate_key_report": REPEATED_KEYS_SQL,
        "key_registry_audit": REGISTRY_AUDIT_SQL,
        "late_arrival_report": LATE_ARRIVALS_BY_MONTH_SQL,
        "reconcile_warehouse_orders": RECONCILED_ORDER_KEYS_SQL,
        "schema_drift_check": DAILY_VOTE_FLIPS_SQL,
        "conflicting_order_keys": ORDERS_WITH_TWO_CUSTOMERS_SQL,
        "detect_timestamp_columns": TIMESTAMP_VOTES_SQL,
        "order_value_reconciliation": ORDER_VALUE_MISMATCHES_SQL,
    }


ORDER_VALUE_MISMATCHES_SQL = (
    "WITH l AS (SELECT order_id, round(sum(price + freight_value), 2) AS items_total FROM ("
    + CLEAN_ORDER_LINES_SQL
    + ") GROUP BY order_id), p AS (SELECT order_id, round(sum(payment_value), 2) AS payments_total FROM ("
    + CLEAN_PAYMENTS_SQL
    + ") GROUP BY order_id) SELECT coalesce(l.order_id, p.order_id) AS order_id, items_total, payments_total, "
    "round(coalesce(payments_total, 0) - coalesce(items_total, 0), 2) AS difference "
    "FROM l FULL OUTER JOIN p ON l.order_id = p.order_id "
    "WHERE (items_total IS NULL OR payments_total IS NULL "
    "OR abs(coalesce(payments_total, 0) - coalesce(items_total, 0)) > 0.01) "
    "AND coalesce(l.order_id, p.order_id) IN (SELECT order_id FROM (" + CLEAN_ORDERS_SQL + "))"
)
