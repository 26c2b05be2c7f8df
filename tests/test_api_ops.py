"""API page operators against pandas walks of the landed attempts."""

import json
import os
import re

import pandas as pd
import pytest

from voltlake.jobs import api


def _pages(data_root, folder):
    return pd.read_parquet(os.path.join(data_root, folder, "api_pages.parquet"))


def _items(payload, key):
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError):
        return None
    items = doc.get(key) if isinstance(doc, dict) else None
    return items if isinstance(items, list) else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetch_summary(spark, data_root, folder):
    pdf = _pages(data_root, folder)
    attempts = pdf.drop(columns=["page_id"]).drop_duplicates()
    expected = {}
    for rid, req in attempts.groupby("request_id", dropna=False):
        pages = req.groupby(["page_no", "request_url"], dropna=False)
        finals, breach = [], False
        for _, p in pages:
            p = p.sort_values("attempt")
            finals.append(int(p.http_status.iloc[-1]))
            fatal = p[p.http_status.isin([400, 401, 403, 404])]
            if (not fatal.empty and p.attempt.max() > fatal.attempt.min()) or p.attempt.nunique() > 4:
                breach = True
        bad = [s for s in finals if s != 200]
        expected[int(rid)] = (len(finals), len(finals) - len(bad), len(req), "ok" if not bad else "failed",
                              min(bad) if bad else None, breach)
    got = {r.request_id: (r.pages, r.pages_ok, r.attempts, r.outcome, r.final_error_status, r.policy_breach)
           for r in api.final_fetch_attempts(spark, os.path.join(data_root, folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_numbered_stops(spark, data_root, folder):
    pdf = _pages(data_root, folder)
    pdf = pdf[pdf.object_id == api.NUMBERED_OBJECT]
    finals = pdf.sort_values(["attempt", "page_id"]).groupby(["request_id", "page_no", "request_url"]).tail(1)
    expected = {}
    for rid, req in finals.groupby("request_id"):
        kept, records, reason = 0, 0, "no_empty_page"
        for _, page in req.sort_values("page_no").iterrows():
            if page.http_status != 200:
                reason = "error"
                break
            items = _items(page.payload, "data")
            kept += 1
            records += sum(isinstance(x, dict) for x in items or [])
            if not items:
                reason = "empty_page"
                break
            if page.page_no >= 1000:
                reason = "max_pages"
                break
        expected[int(rid)] = (kept, records, reason)
    got = {r.request_id: (r.pages_kept, r.records_kept, r.stop_reason)
           for r in api.numbered_page_stops(spark, os.path.join(data_root, folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_pages_follow_next(spark, data_root, folder):
    pdf = _pages(data_root, folder)
    pdf = pdf[(pdf.object_id == api.LINKED_OBJECT) & (pdf.http_status == 200)]
    expected = set()
    for rid, req in pdf.sort_values(["attempt", "page_id"], ascending=[True, False]).groupby("request_id"):
        by_url = {u: p for u, p in zip(req.request_url, req.payload)}
        starts = sorted(u for u in by_url if "since=" in u)
        url, seen = (starts[0] if starts else None), set()
        while url in by_url and url not in seen:
            seen.add(url)
            try:
                doc = json.loads(by_url[url])
            except (TypeError, ValueError):
                break
            for rec in doc.get("records") or []:
                if isinstance(rec, dict):
                    expected.add((int(rid), rec.get("outageId")))
            url = doc.get("next")
    rows, _ = api.linked_records(spark.read.parquet(os.path.join(data_root, folder, "api_pages.parquet"))
                                 .filter(f"object_id = '{api.LINKED_OBJECT}'"))
    assert {(r.request_id, r.outage_id) for r in rows.collect()} == expected


def test_offset_records_are_each_landed_item_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pdf = _pages(data_root, "sf0.01")
    pdf = pdf[pdf.object_id == api.OFFSET_OBJECT]
    last = pdf.sort_values(["page_no", "attempt"]).groupby("request_id").tail(1)
    ok_requests = set(last[last.http_status == 200].request_id)
    good = pdf[(pdf.http_status == 200) & pdf.request_id.isin(ok_requests)]
    good = good.sort_values(["attempt", "page_id"], ascending=[True, False]).groupby(["request_id", "page_no"]).tail(1)
    expected = sum(sum(isinstance(x, dict) for x in (_items(p, "items") or [])) for p in good.payload)
    assert api.ingest_api_offset_pages(spark, folder).count() == expected


def test_station_requests(spark, data_root):
    got = api.render_station_requests(spark, os.path.join(data_root, "sf0.01")).collect()
    for r in got:
        if r.status == "ready":
            assert re.search(r"latitude=-?\d+(\.\d+)?&longitude=-?\d+(\.\d+)?&", r.url)
            assert r.url.endswith("start_date=2026-07-01&end_date=2026-07-16")
        else:
            assert r.url is None
