"""A small pandas model of the cleaning rules, used as a brute-force check of the Spark jobs.

It follows the rules literally, row by row and in source order, on a single machine; it is
only meant for the small test tables.
"""

from __future__ import annotations

import re
from datetime import datetime

import pandas as pd

from tidyload.functions.text import NULL_TOKENS

_TOKENS = set(NULL_TOKENS)
_TS = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})")


def stage(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if isinstance(v, str) and v in _TOKENS else v)
    return out.reset_index(drop=True)


def normalize(v):
    if not isinstance(v, str):
        return v
    return " ".join(v.lower().split()).title()


def parse(v):
    if not isinstance(v, str):
        return None
    m = _TS.fullmatch(v)
    if not m:
        return None
    mo, d, y, h, mi = (int(x) for x in m.groups())
    try:
        return datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def rank_map(values) -> dict:
    out = {}
    for v in values:
        if v not in out:
            out[v] = len(out)
    return out


def clean(df: pd.DataFrame, skip=()) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if c in skip or out[c].dtype != object:
            continue
        if not all(isinstance(v, str) or v is None for v in out[c]):
            continue
        parsed = out[c].map(parse)
        if len(out) > 0 and 2 * parsed.notna().sum() >= len(out):
            out[c] = parsed
        else:
            out[c] = out[c].map(normalize)
    return out


def integer_value(v):
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v)
    return None


SOURCES = [
    "src_customers", "src_orders", "src_order_items", "src_order_payments",
    "src_order_reviews", "src_products", "src_sellers", "src_geolocation",
]


def load(folder: str) -> dict[str, pd.DataFrame]:
    return {t: stage(pd.read_parquet(f"{folder}/{t}.parquet")) for t in SOURCES}


def key_maps(st: dict[str, pd.DataFrame]) -> dict[str, dict]:
    return {
        "customer": rank_map(st["src_customers"].drop_duplicates(subset=["customer_id"]).customer_id),
        "order": rank_map(st["src_orders"].drop_duplicates(subset=["order_id", "customer_id"]).order_id),
        "product": rank_map(st["src_products"].drop_duplicates(subset=["product_id"]).product_id),
        "seller": rank_map(st["src_sellers"].drop_duplicates(subset=["seller_id"]).seller_id),
        "review": rank_map(st["src_order_reviews"].drop_duplicates(subset=["review_id"]).review_id),
    }


def _map(df, col, m):
    df[col] = df[col].map(lambda v: m.get(v)).astype(object)


def transform(st: dict[str, pd.DataFrame], table: str) -> pd.DataFrame:
    """The cleaning rules for one table, literally, with per-run keys."""
    maps = key_maps(st)
    df = st[table].copy()
    if table == "src_geolocation":
        df["geolocation_zip_code_prefix"] = df.geolocation_zip_code_prefix.map(integer_value)
    keys = {
        "src_customers": ["customer_id"],
        "src_orders": ["order_id", "customer_id"],
        "src_order_items": ["order_id", "order_item_id"],
        "src_order_payments": None,
        "src_order_reviews": ["review_id"],
        "src_products": ["product_id"],
        "src_sellers": ["seller_id"],
        "src_geolocation": ["geolocation_zip_code_prefix"],
    }[table]
    df = df.drop_duplicates(subset=keys, keep="first").copy()
    if table == "src_products":
        df["product_category_name"] = df.product_category_name.fillna("N/A")
        df["product_weight_g"] = df.product_weight_g.fillna(0.0)
    if table == "src_sellers":
        df["seller_city"] = df.seller_city.fillna("N/A")
        df["seller_state"] = df.seller_state.fillna("N/A")
    mapped = {
        "src_customers": {"customer_id": "customer"},
        "src_orders": {"order_id": "order", "customer_id": "customer"},
        "src_order_items": {"order_id": "order", "product_id": "product", "seller_id": "seller"},
        "src_order_payments": {"order_id": "order"},
        "src_order_reviews": {"review_id": "review", "order_id": "order"},
        "src_products": {"product_id": "product"},
        "src_sellers": {"seller_id": "seller"},
        "src_geolocation": {},
    }[table]
    for c, e in mapped.items():
        _map(df, c, maps[e])
    if table == "src_customers":
        df["customer_zip_code_prefix"] = df.customer_zip_code_prefix.map(integer_value).astype(object)
    df = clean(df, skip=tuple(mapped) + ("customer_zip_code_prefix", "geolocation_zip_code_prefix"))
    df = df.dropna()
    if keys is None:
        df = df.drop_duplicates()
    return df


def as_rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.astype(object).values.tolist():
        row = []
        for v in r:
            if v is None or (isinstance(v, float) and v != v):
                row.append(None)
            elif isinstance(v, pd.Timestamp):
                row.append(v.to_pydatetime())
            else:
                row.append(v)
        out.append(tuple(row))
    return out
