"""Table cleaning: type a dirty text report into typed columns by fixed fallback rules.

Every row is kept and typing never fails: text columns turn NULL into ``""``,
integer columns take 0 unless the text is a sign and digits that fit, float
columns take 0 unless the text is a floating-point literal, and times become
epoch milliseconds by the lenient rule. The whole job is one projection, with
no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.coerce import (
    accepts_float,
    accepts_integer,
    to_epoch_millis,
    to_float,
    to_integer,
    to_text,
)


@dataclass(frozen=True)
class Rule:
    """How one output column is typed from one input column."""

    source: str
    kind: str  # "keep", "text", "int", "bigint", "float", "epoch_ms"
    output: str | None = None

    @property
    def name(self) -> str:
        return self.output or self.source

    def value(self) -> Column:
        c = F.col(self.source)
        if self.kind == "keep":
            return c
        if self.kind == "text":
            return to_text(c)
        if self.kind in ("int", "bigint"):
            return to_integer(c, self.kind)
        if self.kind == "float":
            return to_float(c)
        if self.kind == "epoch_ms":
            return to_epoch_millis(c)
        raise ValueError(f"unknown rule kind {self.kind!r}")

    def invalid(self) -> Column:
        """True where the value is present but its rule falls back to the default."""
        c = F.col(self.source)
        if self.kind in ("keep", "text"):
            return F.lit(False)
        if self.kind in ("int", "bigint"):
            return c.isNotNull() & ~accepts_integer(c, self.kind)
        if self.kind == "float":
            return c.isNotNull() & ~accepts_float(c)
        if self.kind == "epoch_ms":
            return c.isNotNull() & (to_epoch_millis(c) == 0)
        raise ValueError(f"unknown rule kind {self.kind!r}")


# The per-query search report: output columns in order, with their rules.
SEARCH_STATS_RULES = (
    Rule("stat_id", "keep"),
    Rule("stat_date", "text"),
    Rule("updated_at", "epoch_ms", "updated_ms"),
    Rule("query", "text"),
    Rule("platform", "text"),
    Rule("searches", "int"),
    Rule("bounces", "int"),
    Rule("clicks", "int"),
    Rule("orders", "int"),
    Rule("dwell_ms", "bigint"),
    Rule("gmv", "float"),
    Rule("score", "float"),
)


def clean_table(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Typed columns by ``rules``, one output row per input row."""
    return df.select(*(r.value().alias(r.name) for r in rules))


def reject_report(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per checked input column: values that are NULL and values that fell back to 0.

    One pass over the table; the per-column counts are then unpivoted.
    """
    checked = [r for r in rules if r.kind not in ("keep", "text")]
    aggs = []
    for r in checked:
        aggs.append(F.count_if(F.col(r.source).isNull()).alias(f"{r.source}__null"))
        aggs.append(F.count_if(r.invalid()).alias(f"{r.source}__invalid"))
    wide = df.agg(*aggs)
    pairs = F.array(
        *(
            F.struct(
                F.lit(r.source).alias("column_name"),
                F.col(f"{r.source}__null").alias("n_null"),
                F.col(f"{r.source}__invalid").alias("n_invalid"),
            )
            for r in checked
        )
    )
    return wide.select(F.inline(pairs))
