"""Input quality: width rejects, per-check counts and line counts of the raw logs.

Every count here is one pass over each input. The sources are tagged and
unioned so that one aggregation serves them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.sources.layouts import Layout, with_field_count


def rejected_lines(sources: dict[str, tuple[DataFrame, Layout]], line: str = "line") -> DataFrame:
    """Every line whose width its layout rejects: source, line, n_fields."""
    parts = []
    for name, (df, layout) in sources.items():
        counted = with_field_count(df.select(line), layout, line)
        parts.append(
            counted.where(~layout.accepts(F.col("n_fields")) | F.col("n_fields").isNull()).select(
                F.lit(name).alias("source"), F.col(line).alias("line"), F.col("n_fields").cast("int").alias("n_fields")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_counts(sources: dict[str, DataFrame], line: str = "line") -> DataFrame:
    """Per source, rows and distinct line texts."""
    tagged = None
    for name, df in sources.items():
        part = df.select(F.lit(name).alias("source"), F.col(line).alias("line"))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_line = tagged.groupBy("source", "line").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("source").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )


def check_counts(df: DataFrame, source: str, checks: dict[str, F.Column]) -> DataFrame:
    """One row per check of one source: how many rows meet it (zeros included)."""
    wide = df.agg(*(F.count_if(cond).alias(f"_c{i}") for i, cond in enumerate(checks.values())))
    pairs = F.array(
        *(
            F.struct(F.lit(source).alias("source"), F.lit(name).alias("check"), F.col(f"_c{i}").alias("n_rows"))
            for i, name in enumerate(checks)
        )
    )
    return wide.select(F.inline(pairs))
