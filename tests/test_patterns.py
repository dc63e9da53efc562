"""Mistyped queries, page importance, event chains and visitor summaries against plain definitions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from clicktrail.functions.text import normal_form_text
from clicktrail.jobs import app_events, clicks, journey
from clicktrail.plans import active_visitors, event_chains, mistypes, page_rank
from conftest import data_dir


def one_change(text, alphabet):
    """Every text that one typing mistake makes of ``text``."""
    places = range(len(text) + 1)
    made = {text[:i] + text[i + 1 :] for i in places} | {text[:i] + c + text[i:] for i in places for c in alphabet}
    made |= {text[:i] + c + text[i + 1 :] for i in places[:-1] for c in alphabet}
    return made | {text[:i] + text[i + 1 : i + 2] + text[i : i + 1] + text[i + 2 :] for i in places} - {text}


def test_one_change_apart(spark):
    rng = random.Random(1)
    terms = {"".join(rng.choices("ab水😀", k=rng.randint(1, 5))) for _ in range(40)}
    typed = {"".join(rng.choices("ab水😀", k=rng.randint(1, 6))) for _ in range(400)} - terms
    made = [spark.createDataFrame([(x,) for x in sorted(texts)], f"{name} string") for texts, name in ((typed, "typed"), (terms, "term"))]
    got = [tuple(r) for r in mistypes.one_change_apart(*made).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in typed for b in one_change(a, "ab水😀") & terms}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_mistyped_queries(spark, tables):
    folder = data_dir(tables)
    terms = {normal_form_text(r.term) for r in spark.read.parquet(f"{folder}/watch_terms.parquet").collect()} - {""}
    alphabet = {c for term in terms for c in term}
    lines, visitors = Counter(), {}
    for r in spark.read.parquet(f"{folder}/bounce_lines.parquet").collect():
        f = r.line.split("\t")
        if len(f) >= 10 and f[0] and f[9] == "1":
            typed = normal_form_text(f[2])
            if typed and typed not in terms:
                lines[typed] += 1
                visitors.setdefault(typed, set()).add(f[1])
    expected = {(typed, term, n, len(visitors[typed])) for typed, n in lines.items() for term in one_change(typed, alphabet) & terms}
    got = [tuple(r) for r in journey.mistyped_queries(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def solved(steps):
    """Page importance by solving the equations directly."""
    pages = sorted({page for step in steps for page in step})
    at = {page: k for k, page in enumerate(pages)}
    n = len(pages)
    move = np.zeros((n, n))
    for (source, target), times in steps.items():
        move[at[target], at[source]] += times
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n)), strict=True))


def test_page_importance(spark):
    rng = random.Random(2)
    urls = ["", *(f"p{k}" for k in range(12))]
    rows = [tuple(rng.choices(urls, weights=range(1, 14), k=3)) for _ in range(60)] + [("x", "y", "x")] * 3 + [("self", "self", "")]
    steps = Counter(pair for a, b, c in rows for pair in ((a, b), (b, c)) if all(pair))
    got = {r.url: r for r in page_rank.page_importance(spark.createDataFrame(rows, "refer_url string, cur_url string, to_url string")).collect()}
    expected = solved(steps)
    assert got.keys() == expected.keys()
    for url, r in got.items():
        assert r.importance == pytest.approx(expected[url], rel=1e-4)
        assert r.n_in == sum(n for (_, target), n in steps.items() if target == url)
        assert r.n_out == sum(n for (source, _), n in steps.items() if source == url)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_importance_of_stored_pages(spark, tables):
    folder = data_dir(tables)
    steps = Counter((r.source, r.target) for r in page_rank.page_steps(clicks.click_history(spark, folder)).collect() for _ in range(r.n))
    got = {r.url: r.importance for r in clicks.page_importance(spark, folder).collect()}
    assert got == pytest.approx(solved(steps), rel=1e-4) and sum(got.values()) == pytest.approx(1)


def test_importance_without_steps(spark):
    assert page_rank.page_importance(spark.createDataFrame([], "refer_url string, cur_url string, to_url string")).count() == 0


def chains(events, least, percent):
    """Frequent chains by listing every part of every session."""
    sessions, visitors = {}, {}
    for visitor, session, _, name in sorted(events):
        sessions.setdefault((visitor, session), []).append(name)
    for (visitor, _), names in sessions.items():
        for i in range(len(names)):
            for k in range(i + 2, len(names) + 1):
                visitors.setdefault("\t".join(names[i:k]), set()).add(visitor)
    total = len({visitor for visitor, _ in sessions})
    return {(c, c.count("\t") + 1, len(v), len(v) / total) for c, v in visitors.items() if len(v) >= least and 100 * len(v) >= percent * total}


def test_frequent_chains(spark):
    rng = random.Random(3)
    events = [(f"v{v}", s, k + 1, rng.choice("aab")) for v in range(30) for s in range(3) for k in range(rng.randint(1, 9))]
    made = spark.createDataFrame(events, "visitor_id string, session long, step long, name string")
    for least, percent in ((2, 1), (2, 40)):
        got = [tuple(r) for r in event_chains.frequent_chains(made, least, percent).collect()]
        expected = chains(events, least, percent)
        assert len(got) == len(expected) and set(got) == expected
    assert event_chains.frequent_chains(made.limit(0)).count() == 0


def test_few_frequent_chains_need_no_shuffle_of_the_events(spark, monkeypatch):
    """Most chains of these made-up events are rare, so there are more of them than Spark would broadcast."""
    rows = spark.range(40_000).selectExpr("concat('v', id % 4000) visitor_id", "0L session", "id div 4000 + 1 step", "if(id < 20000, 'a', concat('rare', id)) name")
    plans, threshold = [], "spark.sql.autoBroadcastJoinThreshold"
    kept = event_chains.checkpointed
    monkeypatch.setattr(event_chains, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or kept(df))
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "64k")
    try:
        found = event_chains.frequent_chains(rows).collect()
    finally:
        spark.conf.set(threshold, before)
    assert {(r.chain, r.n_visitors) for r in found} == {("\t".join("a" * n), 4000) for n in range(2, 6)}
    joins = [line for plan in plans for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_chains_of_stored_events(spark):
    folder = data_dir("sf0.001")
    names = {r.event_code: r.event_name for r in app_events.event_dictionary(spark, folder).collect()}
    found = {(r.visitor_id, r.event_ms, names.get(r.event_code, "")) for r in app_events.app_log_parsed(spark, folder).collect()}
    events, before, session = [], (None, 0), 0
    for step, (visitor, ms, name) in enumerate(sorted(x for x in found if x[0] and x[1] and x[2])):
        if visitor != before[0] or ms - before[1] > 1_800_000:
            session = ms
        before = (visitor, ms)
        events.append((visitor, session, step, name))
    got = {tuple(r) for r in app_events.frequent_event_chains(spark, folder).collect()}
    assert got == chains(events, 2, 1)


def test_summaries_of_visitors(spark, scratch):
    """Made-up lines over forty days, loaded in pieces, some of them late and some twice."""
    rng = random.Random(4)
    seen, rows = {}, []
    for day in range(40):
        if day % 9:
            for _ in range(400):
                visitor = f"{rng.randint(0, 8_000):026}"
                seen.setdefault(day, set()).add(visitor)
                fields = ["x"] * 59
                fields[28], fields[46] = f"2026-0{3 + day // 30}-{day % 30 + 1:02} 10:00:00", visitor
                rows.append(("\t".join(fields),))
    rng.shuffle(rows)
    for part in (rows[:5_000], rows[4_000:], rows[:100]):
        active_visitors.add_lines(spark.createDataFrame(part, "line string"), f"{scratch}/days")
    got = active_visitors.active_visitors(active_visitors.merged_summaries(spark, f"{scratch}/days")).collect()
    # March has a day 31 without lines.
    number = {f"2026-0{3 + day // 30}-{day % 30 + 1:02}": day + (day >= 30) for day in seen}
    at = {day + (day >= 30): own for day, own in seen.items()}
    assert {r.day for r in got} == set(number)
    for r in got:
        for span in (1, 7, 30):
            exact = len(set().union(*(at.get(number[r.day] - k, set()) for k in range(span))))
            assert r[f"visitors_{span}d"] == pytest.approx(exact, rel=0.05)
