"""Queries without an SQL statement, checked against brute-force Python over collected rows."""

from __future__ import annotations

import math
import re
import struct
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clicktrail.jobs import app_events, journey, report
from clicktrail.sources.tables import read_table
from conftest import data_dir


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


DIGITS = {ch: str(unicodedata.decimal(ch)) for ch in map(chr, range(0x80, 0x110000)) if unicodedata.decimal(ch, None) is not None}
FLOAT_RE = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)"
    r"|(?:0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))"
)


def py_int(s, bits):
    if s is None:
        return 0
    t = "".join(DIGITS.get(c, c) for c in s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return 0
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else 0


def py_float(s):
    if s is None:
        return 0.0
    t = s.strip("".join(map(chr, range(0x21))))
    if not FLOAT_RE.fullmatch(t):
        return 0.0
    body = t.rstrip("fFdD") if not t.endswith(("NaN", "Infinity")) else t
    if "x" in body.lower() and "p" in body.lower():
        v = float.fromhex(body)
    else:
        v = float(body.replace("Infinity", "inf").replace("NaN", "nan"))
    try:
        return f32(v)
    except OverflowError:
        return math.copysign(math.inf, v)


def test_clean_search_stats_brute_force(spark):
    folder = data_dir("odd")
    raw = read_table(spark, folder, "search_stats_raw").collect()
    got = Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in report.clean_search_stats(spark, folder).drop("updated_ms").collect())
    want = Counter()
    for r in raw:
        row = (
            r.stat_id, r.stat_date or "", r.query or "", r.platform or "",
            py_int(r.searches, 32), py_int(r.bounces, 32), py_int(r.clicks, 32), py_int(r.orders, 32),
            py_int(r.dwell_ms, 64), py_float(r.gmv), py_float(r.score),
        )
        want[tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)] += 1
    assert got == want


def test_query_metrics_brute_force(spark):
    folder = data_dir("odd")
    clean = report.cleaned(spark, folder).collect()
    sums = defaultdict(lambda: [0, 0, 0])
    for r in clean:
        s = sums[r.query]
        s[0] += r.searches
        s[1] += r.bounces
        s[2] += r.clicks
    lo, hi = min(s[0] for s in sums.values()), max(s[0] for s in sums.values())
    want = {}
    for q, (se, bo, cl) in sums.items():
        rate = 0.0 if se <= 0 else 1.0 if bo >= se else f32(f32(bo) / f32(se))
        score = 0.0 if hi <= lo or se <= lo else 1.0 if se >= hi else f32(f32(se - lo) / f32(hi - lo))
        per = 0 if se <= 0 else int(cl / se) if abs(cl) < 2**52 else 0
        want[q] = (se, bo, cl, cl - bo if cl > bo else 0, per, rate, score)
    got = {r.query: tuple(r)[1:] for r in report.query_metrics(spark, folder).collect()}
    assert got == want


def test_reject_report_counts(spark):
    folder = data_dir("odd")
    raw = read_table(spark, folder, "search_stats_raw").collect()
    got = {r.column_name: (r.n_null, r.n_invalid) for r in report.search_stats_reject_report(spark, folder).collect()}
    for col, bits in (("searches", 32), ("bounces", 32), ("clicks", 32), ("orders", 32), ("dwell_ms", 64)):
        nulls = sum(1 for r in raw if r[col] is None)
        invalid = sum(1 for r in raw if r[col] is not None and py_int(r[col], bits) == 0 and not re.fullmatch(r"[+-]?0+", "".join(DIGITS.get(c, c) for c in r[col])))
        assert got[col] == (nulls, invalid), col
    assert set(got) == {"updated_at", "searches", "bounces", "clicks", "orders", "dwell_ms", "gmv", "score"}


def test_query_scores_in_unit_range(spark):
    for r in report.query_scores_normalized(spark, data_dir("odd")).collect():
        assert 0.0 <= r.score_norm <= 1.0 and 0.0 <= r.gmv_norm <= 1.0


def _nf(s):
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


def test_near_miss_queries_brute_force(spark):
    folder = data_dir("odd")
    terms = {r.term for r in read_table(spark, folder, "watch_terms").collect()}
    counts = Counter()
    for r in read_table(spark, folder, "bounce_lines").collect():
        f = r.line.split("\t")
        if len(f) >= 10 and f[0] != "" and f[9] == "1":
            counts[f[2]] += 1
    want = {(q, t, n) for q, n in counts.items() if q not in terms for t in terms if _nf(q) == _nf(t)}
    got = {tuple(r) for r in journey.near_miss_queries(spark, folder).collect()}
    assert got == want


def test_approx_bouncing_visitors_close_to_exact(spark):
    folder = data_dir("sf0.01")
    per_query = journey.bounces_of(spark, folder).groupBy("query").agg(F.count_distinct("visitor_id").alias("n"))
    exact = {r.query: r.n for r in per_query.collect()}
    got = {r.query: r.n_visitors_approx for r in journey.approx_bouncing_visitors_by_query(spark, folder).collect()}
    assert set(got) == set(exact)
    for q, n in exact.items():
        assert abs(got[q] - n) <= (1 if n < 20 else 0.05 * n)


def test_sampled_search_share_within_bound(spark):
    folder = data_dir("sf0.01")
    named = journey.named_events_of(spark, folder)
    n = named.count()
    s = journey.search_events_of(spark, folder).count() / n
    r = app_events.sampled_search_share(spark, folder).first()
    p = r.sample_fraction
    assert abs(r.n_sampled - p * n) <= 4 * math.sqrt(p * n) + 1
    assert abs(r.share_estimate - s) <= 4 * math.sqrt(s * (1 - s) / (p * n)) + 1 / (p * n)


def py_lenient_ms(text):
    """Lenient log time by the documented rule, in plain Python."""
    import datetime as dt

    if text is None:
        return 0
    m = re.match(r" *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})(?![0-9])", text)
    if not m:
        return 0
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    months = y * 12 + mo - 1
    year, month = divmod(months, 12)
    if year < 1 or year > 9999:
        return 0
    first = dt.datetime(year, month + 1, 1, tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    base = int((first - epoch).total_seconds()) * 1000
    return base + ((d - 1) * 86400 + h * 3600 + mi * 60 + s) * 1000


def test_reject_report_float_and_time_columns(spark):
    folder = data_dir("odd")
    raw = read_table(spark, folder, "search_stats_raw").collect()
    got = {r.column_name: (r.n_null, r.n_invalid) for r in report.search_stats_reject_report(spark, folder).collect()}
    edge = "".join(map(chr, range(0x21)))
    for col in ("gmv", "score"):
        nulls = sum(1 for r in raw if r[col] is None)
        invalid = sum(1 for r in raw if r[col] is not None and not FLOAT_RE.fullmatch(r[col].strip(edge)))
        assert got[col] == (nulls, invalid), col
    nulls = sum(1 for r in raw if r.updated_at is None)
    invalid = sum(1 for r in raw if r.updated_at is not None and py_lenient_ms(r.updated_at) == 0)
    assert got["updated_at"] == (nulls, invalid)


def test_updated_ms_brute_force(spark):
    folder = data_dir("odd")
    got = Counter((r.stat_id, r.updated_ms) for r in report.clean_search_stats(spark, folder).collect())
    want = Counter((r.stat_id, py_lenient_ms(r.updated_at)) for r in read_table(spark, folder, "search_stats_raw").collect())
    assert got == want


def _guarded_rate(num, den):
    if den <= 0:
        return 0.0
    if num >= den:
        return 1.0
    return f32(f32(num) / f32(den))


def test_platform_metrics_brute_force(spark):
    folder = data_dir("odd")
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for r in report.cleaned(spark, folder).collect():
        s = sums[(r.stat_date, r.platform)]
        s[0] += 1
        s[1] += r.searches
        s[2] += r.clicks
        s[3] += r.orders
    want = {k: (n, se, cl, od, _guarded_rate(cl, se), _guarded_rate(od, cl)) for k, (n, se, cl, od) in sums.items()}
    got = {(r.stat_date, r.platform): tuple(r)[2:] for r in report.platform_metrics(spark, folder).collect()}
    assert got == want


def test_query_scores_brute_force(spark):
    folder = data_dir("odd")
    per = defaultdict(lambda: ([], []))
    for r in report.cleaned(spark, folder).collect():
        scores, gmvs = per[r.query]
        if math.isfinite(r.score):
            scores.append(r.score)
        if math.isfinite(r.gmv):
            gmvs.append(r.gmv)
    avg = {q: (f32(sum(s) / len(s)) if s else math.nan) for q, (s, _) in per.items()}
    total = {q: float(sum(g)) for q, (_, g) in per.items()}
    finite_avg = [v for v in avg.values() if not math.isnan(v)]
    s_lo, s_hi = (min(finite_avg), max(finite_avg)) if finite_avg else (math.nan, math.nan)
    g_lo, g_hi = min(total.values()), max(total.values())

    def norm32(c, lo, hi):
        if any(math.isnan(x) for x in (c, lo, hi)) or hi <= lo or c <= lo:
            return 0.0
        if c >= hi:
            return 1.0
        return f32(f32(c - lo) / f32(hi - lo))

    def norm64(c, lo, hi):
        if hi <= lo or c <= lo:
            return 0.0
        if c >= hi:
            return 1.0
        return f32((c - lo) / (hi - lo))

    got = {r.query: r for r in report.query_scores_normalized(spark, folder).collect()}
    assert set(got) == set(per)
    for q in per:
        r = got[q]
        assert (math.isnan(r.avg_score) and math.isnan(avg[q])) or r.avg_score == avg[q], q
        assert math.isclose(r.total_gmv, total[q], rel_tol=1e-12, abs_tol=1e-9), q
        assert r.score_norm == norm32(avg[q], s_lo, s_hi), q
        assert math.isclose(r.gmv_norm, norm64(total[q], g_lo, g_hi), rel_tol=1e-6, abs_tol=1e-7), q
