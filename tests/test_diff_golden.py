"""Snapshot diff on hand-made ad logs: counts, anti-join copies, and no empty outputs.

All log rows here are made up for the test.
"""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.operators.sets import diff_summary, key_counts, only_in
from clicktrail.plans.diff import run_snapshot_diff


def ad_line(key, width=18, slot="s"):
    f = ["x"] * width
    f[0], f[1], f[3], f[4] = f"t{key}", f"ip{key}", f"v{key}", f"ad{key}"
    f[2] = slot
    if width > 16:
        f[16] = f"r{key}"
    return "\t".join(f)


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def test_golden_counts_and_differences(spark, scratch):
    old = _write(os.path.join(scratch, "old.txt"), [ad_line("A"), ad_line("A"), ad_line("B"), ad_line("B"), ad_line("C"), ad_line("E", width=17)])
    new = _write(os.path.join(scratch, "new.txt"), [ad_line("B", slot="other"), ad_line("D")])
    result = run_snapshot_diff(spark, old, new, os.path.join(scratch, "old_only"), os.path.join(scratch, "new_only"))
    assert result.counts == {"old_rows": 5, "new_rows": 2, "union_rows": 4, "common_rows": 1, "old_only_rows": 3, "new_only_rows": 1}
    old_only = sorted(r[0].split("\t")[0] for r in spark.read.text(result.old_only_path).collect())
    new_only = [r[0].split("\t")[0] for r in spark.read.text(result.new_only_path).collect()]
    assert old_only == ["tA", "tA", "tC"]
    assert new_only == ["tD"]
    assert result.summary.first().asDict() == result.counts


def test_self_diff_writes_nothing(spark, scratch):
    log = _write(os.path.join(scratch, "log.txt"), [ad_line("A"), ad_line("B")])
    result = run_snapshot_diff(spark, log, log, os.path.join(scratch, "o"), os.path.join(scratch, "n"))
    assert result.counts["old_only_rows"] == 0 and result.counts["new_only_rows"] == 0
    assert result.old_only_path is None and result.new_only_path is None
    assert not os.path.exists(os.path.join(scratch, "o")) and not os.path.exists(os.path.join(scratch, "n"))


def test_empty_inputs_give_zeros(spark, scratch):
    a = _write(os.path.join(scratch, "a.txt"), [])
    b = _write(os.path.join(scratch, "b.txt"), [])
    result = run_snapshot_diff(spark, a, b, os.path.join(scratch, "o"), os.path.join(scratch, "n"))
    assert result.counts == dict.fromkeys(result.counts, 0)


keys = st.lists(st.sampled_from("abcde"), max_size=12)


@settings(max_examples=15, deadline=None)
@given(keys, keys)
def test_diff_laws(spark, left, right):
    a = spark.createDataFrame([(k,) for k in left], "k string")
    b = spark.createDataFrame([(k,) for k in right], "k string")
    s = diff_summary(key_counts(a, b, ("k",))).first()
    assert s.union_rows + s.common_rows == len(set(left)) + len(set(right))
    assert s.old_only_rows == sum(1 for k in left if k not in set(right))
    swapped = diff_summary(key_counts(b, a, ("k",))).first()
    assert (swapped.old_only_rows, swapped.new_only_rows) == (s.new_only_rows, s.old_only_rows)
    copies = sorted(r.k for r in only_in(key_counts(a, b, ("k",)), ("k",), "n_old", "n_new").collect())
    assert copies == sorted(k for k in left if k not in set(right))
