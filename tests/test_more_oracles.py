"""More jobs against message-at-a-time Python versions of their rules."""

import json
from collections import Counter, defaultdict

import duckdb
import pytest

import json_oracle as jo
from compare import assert_same, norm
from flatstream.plans import normalize_jobs as nj
from flatstream.plans import record_jobs as rj
from flatstream.plans import sink_jobs as sj
from flatstream.plans import typed_jobs as tj

FOLDERS = ["sf0.001", "odd"]


def _rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW topic_records AS SELECT * FROM read_parquet('{data_dir}/topic_records.parquet')")
    return con.execute(sql).fetchall()


def _distinct(data_dir, where="topic <> 'store.purchases'"):
    return _rows(data_dir, f"SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, "
                           f"kafka_offset, msg_value, record_ts FROM topic_records WHERE {where}")


def _got(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _valid_docs(recs, keep_collisions=True):
    for t, p, o, v, ts in recs:
        reason, elems = jo.parse(v)
        if reason is None and not keep_collisions and any(jo.collisions(e) for e in elems):
            continue
        if reason is None:
            for e, doc in enumerate(elems):
                yield t, p, o, e, doc, ts


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    return "string"


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_report(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    seen = defaultdict(list)
    for t, p, o, e, doc, ts in _valid_docs(_distinct(d)):
        kinds = set()

        def go(v, keys):
            if isinstance(v, dict):
                for k, c in v.items():
                    go(c, keys + [k])
            elif isinstance(v, list):
                for c in v:
                    go(c, keys)
            elif v is not None:
                kinds.add((jo.flat(keys), _kind(v)))

        go(doc, [])
        for path, kind in kinds:
            seen[(t, path, kind)].append(ts)
    want = Counter({(t, path, kind, len(v), norm(min(v)), norm(max(v))): 1 for (t, path, kind), v in seen.items()})
    assert_same(_got(nj.schema_drift_report(spark, d)), want, "schema_drift_report")


@pytest.mark.parametrize("folder", FOLDERS)
def test_path_catalog(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    counts = Counter()
    for t, p, o, e, doc, ts in _valid_docs(_distinct(d)):
        found = set()

        def go(v, path, in_array):
            if isinstance(v, dict):
                if path:
                    found.add((path, "object"))
                for k, c in v.items():
                    key = k + ("[]" if isinstance(c, list) else "")
                    go(c, f"{path}/{key}" if path else key, False)
            elif isinstance(v, list):
                if not in_array:
                    found.add((path, "array"))
                else:
                    found.add((path, "array"))
                for c in v:
                    go(c, path, True)
            elif v is not None:
                found.add((path, "leaf"))

        go(doc, "", False)
        for path, kind in found:
            counts[(t, path, kind)] += 1
    want = Counter({(t, path, kind, n): 1 for (t, path, kind), n in counts.items()})
    assert_same(_got(nj.path_catalog(spark, d)), want, "path_catalog")


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalized_row_count(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    recs = [(t, p, o, v) for t, p, o, v, _ in _distinct(d)]
    _, positions, rejects = jo.normalize_records(recs)
    msgs = Counter((t, p, o, e) for t, p, o, e, *_ in positions)
    per = defaultdict(lambda: [0, 0, 0])
    for t, p, o, e in msgs:
        per[t][0] += 1
    for t, *_ in positions:
        per[t][1] += 1
    for t, *_ in rejects:
        per[t][2] += 1
    want = Counter({(t, *v): 1 for t, v in per.items()})
    assert_same(_got(nj.normalized_row_count(spark, d)), want, "normalized_row_count")


@pytest.mark.parametrize("folder", FOLDERS)
def test_survey_zips_and_order_alignment(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    longest, shortest, inner, outer = Counter(), Counter(), Counter(), Counter()
    for t, p, o, e, doc, ts in _valid_docs(_distinct(d, "topic = 'store.surveys'")):
        s = doc.get("survey") if isinstance(doc.get("survey"), dict) else {}

        def arr(*keys):
            v = s
            for k in keys:
                v = v.get(k) if isinstance(v, dict) else None
            return v if isinstance(v, list) else []

        a = [arr("delivery", "q1", "options"), arr("delivery", "q2", "options"), arr("product", "q1", "options")]
        q1 = s.get("delivery", {}).get("q1", {}) if isinstance(s.get("delivery"), dict) else {}
        ans = q1.get("answer") if isinstance(q1, dict) else None
        resp = doc.get("respondent")
        for i in range(max([1] + [len(x) for x in a])):
            vals = [x[i] if i < len(x) else None for x in a]
            longest[(t, p, o, i, resp, *vals, ans)] += 1
        for i in range(min(len(x) for x in a)):
            shortest[(t, p, o, i, resp, *[x[i] for x in a], ans)] += 1
    assert_same(_got(tj.zip_explode(spark, d)), longest, "zip_explode")
    assert_same(_got(tj.zip_explode_shortest(spark, d)), shortest, "zip_explode_shortest")
    for t, p, o, e, doc, ts in _valid_docs(_distinct(d, "topic = 'store.orders'")):
        order = doc.get("order") if isinstance(doc.get("order"), dict) else {}
        items = order.get("items") if isinstance(order.get("items"), list) else []
        pays = order.get("payments") if isinstance(order.get("payments"), list) else []

        def field(x, k):
            return x.get(k) if isinstance(x, dict) else None

        for i in range(max(len(items), len(pays))):
            row = (t, p, o, i, field(items[i], "sku") if i < len(items) else None,
                   field(pays[i], "method") if i < len(pays) else None)
            outer[row] += 1
            if i < len(items) and i < len(pays):
                inner[row] += 1
    assert_same(_got(tj.align_arrays_inner(spark, d)), inner, "align_arrays_inner")
    assert_same(_got(tj.align_arrays_outer(spark, d)), outer, "align_arrays_outer")


def _purchase(payload):
    try:
        doc = json.loads(payload)
    except ValueError:
        return None
    matches = []

    def go(v, keys, idx):
        if isinstance(v, dict):
            for k, c in v.items():
                if k == "Compra" and isinstance(c, dict):
                    matches.append((keys + [k], idx, c))
                go(c, keys + [k], idx)
        elif isinstance(v, list):
            for i, c in enumerate(v):
                go(c, keys, idx + [i])

    go(doc, [], [])
    if not matches:
        return None
    c = max(matches, key=lambda m: (m[0], m[1]))[2]
    out = []
    for f in ("rowkey", "IdCompra", "IdCompraEntrega", "IdFreteEntregaTipo"):
        v = c.get(f)
        if not isinstance(v, int) or isinstance(v, bool) or not -2**31 <= v < 2**31:
            return None
        out.append(v)
    return tuple(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchases(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    recs = _distinct(d, "topic = 'store.purchases' AND msg_value IS NOT NULL")
    extracted, capped, untyped = Counter(), Counter(), Counter()
    for t, p, o, v, ts in recs:
        payload = v[40:]
        got = _purchase(payload)
        if got is not None:
            extracted[(t, p, o, *got)] += 1
        cap = payload[:560]
        try:
            ok = isinstance(json.loads(jo.SPACE.sub("", cap)), dict)
        except ValueError:
            ok = False
        capped[(t, p, o, cap, ok)] += 1
        try:
            parsed = json.loads(payload)
            untyped[(t, p, o, True, tuple(sorted(parsed)) if isinstance(parsed, dict) else None)] += 1
        except ValueError:
            untyped[(t, p, o, False, None)] += 1
    assert_same(_got(rj.extract_purchase(spark, d)), extracted, "extract_purchase")
    assert_same(_got(rj.strip_envelope_capped(spark, d)), capped, "strip_envelope_capped")
    assert_same(_got(rj.parse_untyped(spark, d)), untyped, "parse_untyped")


@pytest.mark.parametrize("folder", FOLDERS)
def test_rows_to_cells_and_mapped_cells(spark, data_root, folder):
    d = f"{data_root}/{folder}"

    def cells(topic, key, mapping=None):
        recs = _distinct(d, f"topic = '{topic}'")
        by_rec = {(t, p, o): ts for t, p, o, v, ts in recs}
        leaves, _, _ = jo.normalize_records([(t, p, o, v) for t, p, o, v, _ in recs])
        rows = defaultdict(dict)
        for t, p, o, e, r, path, v in leaves:
            rows[(t, p, o, e, r)][path] = v
        best = {}
        for (t, p, o, e, r), fields in rows.items():
            k = fields.get(key)
            if k is None:
                continue
            order = (by_rec[(t, p, o)], p, o, e, r)
            for f, v in fields.items():
                q = mapping.get(f) if mapping is not None else f
                if q is None:
                    continue
                if (k, q) not in best or best[(k, q)][0] < order:
                    best[(k, q)] = (order, v)
        return Counter({(k, "dados", q, v): 1 for (k, q), (_, v) in best.items()})

    assert_same(_got(sj.rows_to_cells(spark, d)), cells("store.customers", "customer_id"), "rows_to_cells")
    assert_same(_got(sj.mapped_cells(spark, d)), cells("store.orders", "order_id", sj.ORDER_QUALIFIERS), "mapped_cells")


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_lines_wide(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = Counter()
    for t, p, o, e, doc, ts in _valid_docs(_distinct(d, "topic = 'store.orders'"), keep_collisions=False):
        order = doc.get("order") if isinstance(doc.get("order"), dict) else {}
        items = order.get("items") if isinstance(order.get("items"), list) else []
        for i in range(max(1, len(items))):
            item = items[i] if i < len(items) and isinstance(items[i], dict) else {}
            want[(t, p, o, i, order.get("id"), item.get("sku"))] += 1
    got = tj.order_lines_wide(spark, d).select(
        "topic", "kafka_partition", "kafka_offset", "item_pos", "order_id", "order_items_sku")
    assert_same(_got(got), want, "order_lines_wide")
