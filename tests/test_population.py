"""Population jobs against a plain-Python reading of the same API responses."""

from __future__ import annotations

import json
import math
import statistics

import pandas as pd
import pytest

from restate.functions.json_docs import check_document
from restate.plans import population

ENVELOPE = {"annotations", "columns", "data", "page"}
EXPECTED = sorted(["Nation ID", "Nation", "Year", "Population"])


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _int(text):
    try:
        return int(str(text).strip(" "))
    except ValueError:
        return None


def _trunc(text):
    try:
        x = float(str(text).strip(" "))
    except ValueError:
        return None
    if math.isnan(x) or math.isinf(x):
        return None
    return int(x)


def reference(root: str) -> dict:
    """Landed documents, accepted records and the cleaned table, computed in Python."""
    p = pd.read_parquet(f"{root}/api_payloads.parquet")
    docs = []
    for row in p.itertuples():
        ok, _, doc = check_document(row.body)
        if row.http_status != 200 or not ok or pd.isna(row.http_status):
            continue
        ts = row.fetched_at.tz_convert("UTC")
        name = f"population_{ts:%Y%m%d_%H%M%S}.json"
        d = json.loads(doc)
        keys = set(d) if isinstance(d, dict) else None
        cols = d.get("columns") if isinstance(d, dict) else None
        data = d.get("data") if isinstance(d, dict) else None
        rules = {
            "no_rescued_data": keys is not None and not (keys - ENVELOPE),
            "has_data": isinstance(data, list) and len(data) > 0,
            "expected_columns": isinstance(cols, list) and sorted(cols) == EXPECTED,
        }
        docs.append({"fetch_id": row.fetch_id, "file": name, "version": ts.replace(tzinfo=None),
                     "body": row.body, "rules": rules, "data": data,
                     "unknown": sorted(keys - ENVELOPE) if keys is not None else None})
    records = []
    for d in docs:
        if not all(d["rules"].values()):
            continue
        for r in d["data"]:
            nation = r.get("Nation")
            nid = r.get("Nation ID")
            records.append({
                "source_file": d["file"], "version": d["version"],
                "nation": None if nation is None else _text(nation).strip(" "),
                "nation_id": None if nid is None else _text(nid).strip(" "),
                "population": None if r.get("Population") is None else _trunc(_text(r["Population"])),
                "year": None if r.get("Year") is None else _int(_text(r["Year"])),
            })
    best = {}
    for r in records:
        k = (r["nation_id"], r["year"])
        rank = (r["version"], -1 if r["population"] is None else 1, r["population"] or 0)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    silver = [v[1] for v in best.values()]
    valid = [r for r in silver if r["nation_id"] is not None and r["year"] is not None
             and r["population"] is not None and r["population"] > 0]
    return {"docs": docs, "records": records, "silver": silver, "valid": valid}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def case(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, reference(root)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_check_document_is_strict():
    assert check_document('{"a": 1}')[0]
    assert not check_document('{"a": 1} trailing')[0]
    assert not check_document('{"a": NaN}')[0]
    assert not check_document(None)[0]
    assert not check_document("<html>502</html>")[0]
    assert json.loads(check_document('{"p": 1.2e+08, "q": 123.0}')[2]) == {"p": "1.2e+08", "q": "123.0"}


def test_explode_records(spark, case):
    root, ref = case
    got = rows(population.explode_records(spark, root),
               "source_file", "nation", "nation_id", "population", "year")
    want = sorted(((r["source_file"], r["nation"], r["nation_id"], r["population"], r["year"])
                   for r in ref["records"]), key=repr)
    assert got == want


def test_silver_population_gate_names_rules(spark, case):
    root, ref = case
    bad = [r for r in ref["silver"] if r not in ref["valid"]]
    if bad:
        with pytest.raises(Exception, match="silver population failed rules"):
            population.silver_population(spark, root)
    else:
        assert population.silver_population(spark, root).count() == len(ref["silver"])


def test_envelope_rules_on_made_up_documents(spark):
    """Each document below is made up for the test."""
    from pyspark.sql import functions as F

    from restate.plans.population import typed_documents

    cols = ["Nation ID", "Nation", "Year", "Population"]
    rec = {"Nation ID": "01000US", "Nation": " Testland ", "Year": 2014, "Population": 1.2e8}
    docs = {
        "ok": {"annotations": {}, "columns": cols, "data": [rec], "page": {}},
        "reordered": {"annotations": {}, "columns": cols[::-1], "data": [rec], "page": {}},
        "empty_data": {"annotations": {}, "columns": cols, "data": [], "page": {}},
        "extra_column": {"annotations": {}, "columns": cols + ["Slug"], "data": [rec], "page": {}},
        "unknown_key": {"annotations": {}, "columns": cols, "data": [rec], "page": {}, "zz": 1},
        "not_object": [1, 2],
    }
    rows = [(name, json.dumps(d)) for name, d in docs.items()]
    df = spark.createDataFrame(rows, "source_file string, body string").withColumn(
        "doc", F.col("body"))
    got = {r["source_file"]: r for r in typed_documents(df).collect()}
    assert got["ok"]["doc_ok"] and got["reordered"]["doc_ok"]
    assert got["empty_data"]["rule_has_data"] and not got["empty_data"]["doc_ok"]
    assert got["extra_column"]["rule_expected_columns"]
    assert got["unknown_key"]["unknown_keys"] == ["zz"] and got["unknown_key"]["rule_no_rescued_data"]
    assert not got["not_object"]["doc_ok"]
    text = json.loads(check_document(json.dumps(docs["ok"]).replace("120000000.0", "1.2e+08"))[2])
    assert text["data"][0]["Population"] == "1.2e+08"
