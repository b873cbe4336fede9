from collections import Counter

import pandas as pd
import pandas_model as pm

from tidyload.plans.backfill import backfill_orders

TS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date", "order_estimated_delivery_date"]


def replay(folder):
    """Day-by-day insert-only replay with the pinned schema, one day at a time."""
    orders = pm.stage(pd.read_parquet(f"{folder}/src_orders.parquet"))
    orders["_pos"] = range(len(orders))
    cust = pm.stage(pd.read_parquet(f"{folder}/src_customers.parquet"))
    reg = pd.read_parquet(f"{folder}/key_registry.parquet")
    omap = dict(zip(reg[reg.entity == "order"].natural_key, reg[reg.entity == "order"].surrogate_id))
    cmap = dict(zip(reg[reg.entity == "customer"].natural_key, reg[reg.entity == "customer"].surrogate_id))
    nxt = max(cmap.values()) + 1
    for k in cust.drop_duplicates(subset=["customer_id"]).customer_id:
        if k not in cmap:
            cmap[k] = nxt
            nxt += 1
    onext = max(omap.values()) + 1
    orders["_day"] = orders.ingest_ts.dt.date
    out, held = [], set()
    for day in sorted(orders._day.unique()):
        vis = orders[orders._day <= day].sort_values("_pos")
        for k in vis.drop_duplicates(subset=["order_id", "customer_id"]).order_id:
            if k not in omap:
                omap[k] = onext
                onext += 1
        f = vis.drop_duplicates(subset=["order_id", "customer_id"], keep="first").copy()
        f["order_id"] = f.order_id.map(omap)
        f["customer_id"] = f.customer_id.map(lambda v: cmap.get(v))
        f["order_status"] = f.order_status.map(pm.normalize)
        for c in TS:
            f[c] = f[c].map(pm.parse)
        f = f.drop(columns=["ingest_ts", "_pos", "_day"]).dropna()
        f = f[~f.order_id.isin(held)]
        held.update(f.order_id)
        if len(f):
            out.append(f.assign(loaded_at=pd.Timestamp(day) + pd.Timedelta(days=1)))
    cols = ["order_id", "customer_id", "order_status", *TS, "loaded_at"]
    return Counter(pm.as_rows(pd.concat(out)[cols]))


def test_backfill_equals_day_by_day_replay(spark, sf001, odd):
    for folder in (sf001, odd):
        got = Counter(tuple(r) for r in backfill_orders(spark, folder).collect())
        assert got == replay(folder)
