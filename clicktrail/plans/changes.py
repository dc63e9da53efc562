"""Why two copies of the ad click log differ: clicks rewritten in one field, lost or gained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.plans.diff import KEY_COLUMNS
from clicktrail.session import checkpointed


def _masked() -> Column:
    """A key under five signs, each with the name of one field and the text of the others."""
    signs = []
    for changed in KEY_COLUMNS:
        others = [F.lit("").alias(name) if name == changed else F.col(name) for name in KEY_COLUMNS]
        signs.append(F.struct(F.lit(changed).alias("change"), F.struct(*others).alias("others"), F.col(changed).alias("value")))
    return F.inline(F.array(*signs))


def explained_changes(counts: DataFrame) -> DataFrame:
    """One row for each pair of an old and a new key that differ in one field, and for each key without a pair.

    ``counts`` has each distinct key with its lines in both copies. Keys in both copies are left
    out. ``change`` is the differing field, or 'lost' and 'gained'; the key columns hold the old key
    (for 'gained' the new one), and ``new_value`` the new text of the differing field.

    Keys that share a sign differ in that sign's field only, so one join finds all pairs.
    """
    single = checkpointed(counts.where("n_old = 0 or n_new = 0"))
    old, new = (single.where(f"{side} > 0").select(*KEY_COLUMNS) for side in ("n_old", "n_new"))
    left = old.select(F.struct(*KEY_COLUMNS).alias("old"), _masked()).drop("value")
    right = new.select(F.struct(*KEY_COLUMNS).alias("new"), _masked())
    pairs = checkpointed(left.join(right, ["change", "others"]).select("change", "old", "new", F.col("value").alias("new_value")))
    rewritten = pairs.select("change", "old.*", "new_value")
    nothing = F.lit(None).cast("string").alias("new_value")
    lost = old.join(pairs.select("old.*"), list(KEY_COLUMNS), "left_anti").select(F.lit("lost").alias("change"), *KEY_COLUMNS, nothing)
    gained = new.join(pairs.select("new.*"), list(KEY_COLUMNS), "left_anti").select(F.lit("gained").alias("change"), *KEY_COLUMNS, nothing)
    return rewritten.unionByName(lost).unionByName(gained)
