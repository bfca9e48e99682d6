"""Jobs compared with direct Python computations over the generated tables (normal and odd rows)."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aedes.operators.clusters import locality_queries
from aedes.plans import jobs

FOLDERS = ["sf0.01", "odd"]
WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　"


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def rules_of(base):
    out = {}
    seen = set()
    for r in table(base, "lookup_rules"):
        if (r["rule_set"], r["priority"]) in seen:
            continue
        seen.add((r["rule_set"], r["priority"]))
        out.setdefault(r["rule_set"], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: r["priority"])
    return out


def district(name, rules):
    if name is None:
        return None
    if name == "":
        return "Unknown"
    for r in rules["area_district"]:
        if r["pattern"].lower() in name.lower():
            return r["value"]
    return "D01"


def iso_local(text, fallback):
    if not text:
        return fallback
    m = re.match(r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|z|[+-]\d{2}(?::?\d{2})?)?$", text)
    if not m:
        return fallback
    local = dt.datetime.fromisoformat(m.group(1).replace(" ", "T"))
    off = m.group(2)
    if not off:
        return local
    if off in ("Z", "z"):
        minutes = 0
    else:
        digits = off[1:].replace(":", "")
        minutes = int(digits[:2]) * 60 + (int(digits[2:4]) if len(digits) > 2 else 0)
        minutes = -minutes if off[0] == "-" else minutes
    return local + dt.timedelta(minutes=480 - minutes)


@pytest.fixture(params=FOLDERS)
def base(request, data_root):
    return str(data_root / request.param)


def test_flatten_forecast(spark, base):
    rules = rules_of(base)
    phrases = [r["pattern"].lower() for r in rules["rain_phrase"]]
    seen, expect = set(), []
    for p in table(base, "forecast_polls"):
        if p["poll_id"] in seen:
            continue
        seen.add(p["poll_id"])
        if p["code"] != 0 or p["data"] is None or not p["data"]["items"] or p["data"]["items"][0] is None:
            continue
        item = p["data"]["items"][0]
        for k, f in enumerate(item["forecasts"] or []):
            text = f["forecast"]
            rain = text is not None and any(ph in text.lower() for ph in phrases)
            expect.append((p["poll_id"], k, f["area"], district(f["area"], rules), text, rain,
                           iso_local(item["update_timestamp"], p["fetched_at"])))
    got = [tuple(r) for r in jobs.flatten_forecast(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expect, key=repr)


def test_flatten_rainfall(spark, base):
    rules = rules_of(base)
    seen, expect = set(), []
    for p in table(base, "rain_polls"):
        if p["poll_id"] in seen:
            continue
        seen.add(p["poll_id"])
        if p["code"] != 0 or p["data"] is None:
            continue
        names = {}
        for s in p["data"]["stations"] or []:
            names[s["id"]] = s["name"]
        for i, rd in enumerate(p["data"]["readings"] or []):
            for j, pt in enumerate(rd["data"] or []):
                area = names[pt["stationId"]] if pt["stationId"] in names else "Unknown Area"
                val = pt["value"] if pt["value"] is not None else 0.0
                expect.append((p["poll_id"], i, j, pt["stationId"], area, district(area, rules), val, val >= 10.0,
                               iso_local(rd["timestamp"], p["fetched_at"])))
    got = [tuple(r) for r in jobs.flatten_rainfall(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expect, key=repr)


def _first_digits(text):
    m = re.search(r"[0-9]+", text or "")
    return m.group(0) if m else None


def test_clean_feed_records(spark, base):
    seen, expect = set(), []
    for r in table(base, "wait_feed"):
        if r["ingest_seq"] in seen:
            continue
        seen.add(r["ingest_seq"])
        name = (r["hospital_name"] or "").strip(WS)
        d = _first_digits(r["doctor_wait_time"])
        if not name or d is None:
            continue
        minutes = int(d) * (60 if ("hour" in r["doctor_wait_time"].lower() or "hr" in r["doctor_wait_time"].lower()) else 1)
        hours = (Decimal(minutes) / Decimal(60)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if hours > Decimal("99.99"):
            continue
        p = _first_digits(r["patients_waiting"])
        expect.append((r["ingest_seq"], name, int(p) if p is not None and len(p) < 10 else None, minutes, hours,
                       f"{minutes // 60} hr {minutes % 60} min", r["updated_at"]))
    got = [tuple(x)[1:] for x in jobs.clean_wait_records(spark, base).where("source_kind = 'feed'").collect()]
    assert sorted(got, key=repr) == sorted(expect, key=repr)


def _props(f):
    return dict(f["properties"] or [])


def test_read_cluster_features(spark, base):
    seen, expect = set(), []
    for f in table(base, "cluster_features"):
        key = (f["snapshot_file"], f["feature_pos"])
        if key in seen:
            continue
        seen.add(key)
        p = _props(f)
        loc = next((p[k] for k in ("LOCALITY", "name", "NAME") if p.get(k)), "")
        case = 0
        for k in ("CASE_SIZE", "case_size", "NO_OF_CASES"):
            v = p.get(k)
            if not v:
                continue
            try:
                num = float(v)
            except ValueError:
                num = None
            if num is not None and num == 0:
                continue
            try:
                case = int(v.strip())
            except ValueError:
                try:
                    case = int(float(v))
                except (ValueError, OverflowError):
                    case = 0
            break
        stamp = next((p[k] for k in ("FMEL_UPD_D", "date") if p.get(k)), "")
        day = dt.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", f["snapshot_file"]).group(0))
        expect.append((f["snapshot_file"], f["feature_pos"], day, p.get("OBJECTID"), loc, case, stamp,
                       f["geometry"]["type"], f["geometry"]["coordinates"]))
    got = [tuple(r) for r in jobs.read_cluster_features(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expect, key=repr)


LOCALITIES = {
    "Jalan Senang": [("Jalan Senang", "road")],
    "Lorong 5 (Blk 12, 14)": [("12 Lorong 5", "block"), ("14 Lorong 5", "block")],
    "Serangoon Ave 3, 4 (Sunny Court)": [("Sunny Court", "building"), ("Serangoon Ave 3", "road"), ("Serangoon Ave 4", "road")],
    "Hill St / Hill St / Mount Rd": [("Hill St", "road"), ("Mount Rd", "road")],
    "Old Rd (East) Lane": [("Old Rd (East) Lane", "road")],
    "": [],
}


def test_locality_queries(spark):
    rows = spark.createDataFrame([(k,) for k in LOCALITIES], "locality string").select("locality", locality_queries(F.col("locality")).alias("q"))
    assert {r.locality: [tuple(q) for q in r.q] for r in rows.collect()} == LOCALITIES


def test_resolve_and_simple_geocoder(spark, base):
    rules = rules_of(base)
    abbrev = {r["pattern"].upper(): r["value"] for r in rules["street_abbrev"]}
    gaz = table(base, "gazetteer")
    index = {}
    for g in gaz:
        for w in set(g["address"].upper().split()):
            index.setdefault(w, []).append(g)

    def expand(q):
        return [abbrev.get(w.upper(), w.upper()) for w in q.split()]

    def search(q):
        toks = set(expand(q))
        pools = [index.get(t, []) for t in toks]
        cands = [g for g in min(pools, key=len) if toks <= set(g["address"].upper().split())] if pools else []
        if not cands:
            return 0, None
        return min(10, len(cands)), min(cands, key=lambda g: (len(g["address"].upper().split()), g["postal"], g["address_id"]))

    got = {(r.snapshot_file, r.feature_pos, r.query_pos): r for r in jobs.resolve_localities(spark, base).collect()}
    for r in jobs.explode_localities(spark, base).collect():
        n, hit = search(r.query)
        e = expand(r.query)
        ok = hit is not None and (" ".join(e) in hit["address"].upper() or (len(e) > 1 and " ".join(e[1:]) in hit["address"].upper()))
        g = got[(r.snapshot_file, r.feature_pos, r.query_pos)]
        postal = hit["postal"] if ok and hit["postal"] not in (None, "NIL") else ""
        assert (g.VERIFIED, g.POSTAL, g.MATCH_COUNT) == ("Y" if ok else "N", postal, n)
        assert g.ADDRESS == ((hit or {}).get("address") or "")

    simple = {(r.snapshot_file, r.feature_pos): r for r in jobs.geocode_clusters_simple(spark, base).collect()}
    for r in jobs.read_cluster_features(spark, base).collect():
        q = re.sub(r"\([^)]*\)", "", r.locality).split("/")[0].split(",")[0].strip(WS)
        _, hit = search(q) if q else (0, None)
        s = simple[(r.snapshot_file, r.feature_pos)]
        if hit is not None and hit["postal"] not in ("", "NIL", None):
            assert (s.POSTAL, s.ADDRESS) == (hit["postal"], hit["address"])
        else:
            kw = next((x for x in rules["locality_sector"] if x["pattern"] in r.locality.lower()), None)
            assert s.POSTAL == (kw["value"] + "0000" if kw else "")
            assert s.ROAD_NAME == (kw["pattern"] if kw else "")
        assert s.VERIFIED == ("Y" if s.POSTAL else "N") and s.POSTAL_PREFIX == s.POSTAL[:2]


def test_daily_rainfall_names_as_of_date(spark, base):
    seen, ok = set(), []
    for p in table(base, "rain_days"):
        if p["payload_id"] in seen or p["code"] != 0 or p["data"] is None:
            continue
        seen.add(p["payload_id"])
        ok.append(p)
    best = {}
    for p in ok:
        k = (p["requested_date"], p["page"])
        if k not in best or (p["fetched_at"], p["payload_id"]) > (best[k]["fetched_at"], best[k]["payload_id"]):
            best[k] = p
    meta = {}
    for p in best.values():
        for pos, s in enumerate(p["data"]["stations"] or []):
            sid = s["id"] or s["device_id"]
            name = s["name"] or s["area"]
            if sid and name:
                key = (sid, p["requested_date"])
                order = (p["page"], p["payload_id"], pos)
                if key not in meta or order > meta[key][0]:
                    meta[key] = (order, name)
    got = {(r.station_id, r.record_date): r.station_name for r in jobs.daily_rainfall(spark, base).collect()}
    for (sid, day), name in got.items():
        known = [(d, n) for (s, d), (_, n) in meta.items() if s == sid and d <= day]
        assert name == (max(known)[1] if known else f"Station-{sid}")


def test_union_counts_every_source(spark, base):
    raw = jobs.union_wait_feeds(spark, base)
    n_feed = len({r["ingest_seq"] for r in table(base, "wait_feed")})
    n_table = jobs.extract_wait_matrix(spark, base).count()
    n_cards = jobs.extract_wait_cards(spark, base).count()
    assert raw.count() == n_feed + n_table + n_cards
