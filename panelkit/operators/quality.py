"""Data-quality profiles of a panel: coverage, gaps, ranges, sentinels, keys, names.

Every profile is one aggregation (partial aggregation before the shuffle), so
a group holding a large share of rows is reduced map-side first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from panelkit.functions.exact import rounded
from panelkit.operators.reshape import stack_indicators, unpivot_panel


def coverage(df: DataFrame, period: str, group: str, period_alias: str, rows_alias: str, groups_alias: str) -> DataFrame:
    """Rows (repeats counted) and distinct non-NULL groups per period value."""
    return (
        df.groupBy(F.col(period).alias(period_alias))
        .agg(F.count(F.lit(1)).alias(rows_alias), F.count_distinct(group).alias(groups_alias))
        .orderBy(period_alias)
    )


def entity_rows(df: DataFrame, label: str, value: str, columns: Mapping[str, str], order_by: Sequence[str] = ()) -> DataFrame:
    """Every row whose ``label`` equals ``value`` exactly, projected and renamed."""
    out = df.where(F.col(label) == F.lit(value)).select(*[F.col(src).alias(alias) for alias, src in columns.items()])
    return out.orderBy(*order_by) if order_by else out


def range_profile(df: DataFrame, metrics: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row: ``(column, min_alias, max_alias)`` extremes, NULLs skipped."""
    aggs = []
    for col, lo, hi in metrics:
        aggs += [F.min(col).alias(lo), F.max(col).alias(hi)]
    return df.agg(*aggs)


def null_profile(df: DataFrame, total_alias: str, metrics: Mapping[str, str]) -> DataFrame:
    """One row: total rows and the NULL count of each column (``alias -> column``)."""
    aggs = [F.count(F.lit(1)).alias(total_alias)]
    aggs += [F.count_if(F.col(src).isNull()).alias(alias) for alias, src in metrics.items()]
    return df.agg(*aggs)


def sentinel_rows(
    df: DataFrame,
    period: str,
    period_value: str,
    checked: Sequence[str],
    columns: Mapping[str, str],
    sentinel: Decimal | int = 0,
    order_by: Sequence = (),
) -> DataFrame:
    """Rows of one period where any checked column equals the sentinel value."""
    hit = None
    for c in checked:
        cond = F.col(c) == F.lit(Decimal(sentinel))
        hit = cond if hit is None else hit | cond
    out = df.where((F.col(period) == F.lit(period_value)) & hit).select(
        *[F.col(src).alias(alias) for alias, src in columns.items()]
    )
    return out.orderBy(*order_by) if order_by else out


def balance(df: DataFrame, group: str, period: str, periods: Mapping[str, str]) -> DataFrame:
    """Rows per group in each named period (``alias -> period value``); 0 where none."""
    aggs = [F.count(F.when(F.col(period) == F.lit(v), 1)).alias(alias) for alias, v in periods.items()]
    return df.groupBy(group).agg(*aggs).orderBy(group)


def null_profile_long(df: DataFrame, keys: Sequence[str], indicators: Sequence[str]) -> DataFrame:
    """Rows, NULL count and NULL percentage (2 places) per key group and indicator."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in indicators]
    wide = df.groupBy(*keys).agg(*aggs)
    long = stack_indicators(wide, [*keys, "rows"], {"nulls": "nulls__{}"}, indicators)
    pct = rounded(F.try_divide(F.col("nulls").cast("decimal(20,0)") * 100, F.col("rows")), 2)
    return long.select(*keys, "indicator", "rows", "nulls", pct.alias("null_pct"))


def zero_counts_long(df: DataFrame, period: str, indicators: Sequence[str], sentinel: Decimal | int = 0) -> DataFrame:
    """Per period and indicator with at least one sentinel value: rows, hits, percentage."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c) == F.lit(Decimal(sentinel))).alias(f"zeros__{c}") for c in indicators]
    wide = df.groupBy(period).agg(*aggs)
    long = stack_indicators(wide, [period, "rows"], {"zeros": "zeros__{}"}, indicators).where(F.col("zeros") > 0)
    pct = rounded(F.try_divide(F.col("zeros").cast("decimal(20,0)") * 100, F.col("rows")), 2)
    return long.select(period, "indicator", "rows", "zeros", pct.alias("zero_pct"))


def range_violations(df: DataFrame, ids: Sequence[str], indicators: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Every non-NULL value outside ``[min_valid, max_valid]`` of its indicator.

    ``bounds`` has ``indicator, min_valid, max_valid`` with at most one row
    per indicator (so at most ``len(indicators)`` rows): it is broadcast.
    """
    long = unpivot_panel(df, ids, indicators).where(F.col("value").isNotNull())
    joined = long.join(F.broadcast(bounds), "indicator")
    return joined.where((F.col("value") < F.col("min_valid")) | (F.col("value") > F.col("max_valid"))).select(
        *ids, "indicator", "value", "min_valid", "max_valid"
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], row_columns: Sequence[str]) -> DataFrame:
    """Keys on two or more rows: row count, distinct whole rows, and repeat/conflict.

    Rows are first counted per distinct whole row (map-side combined), so a key
    with very many copies is reduced before it is shuffled by key.
    """
    scoped = df.where(F.col(keys[0]).isNotNull())
    versions = scoped.groupBy(*row_columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(*keys).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("rows") >= 2).select(
        *keys,
        "rows",
        "distinct_rows",
        F.when(F.col("distinct_rows") == 1, "repeat").otherwise("conflict").alias("kind"),
    )


def unpaired_entities(df: DataFrame, entity: str, period: str, base: str, current: str) -> DataFrame:
    """Entities with rows in exactly one of the two rounds, with that round and row count."""
    scoped = df.where(F.col(entity).isNotNull() & F.col(period).isin(base, current))
    per = scoped.groupBy(entity).agg(
        F.count_if(F.col(period) == base).alias("n_base"), F.count_if(F.col(period) == current).alias("n_cur")
    )
    one = per.where((F.col("n_base") == 0) | (F.col("n_cur") == 0))
    return one.select(
        entity,
        F.when(F.col("n_base") > 0, F.lit(base)).otherwise(F.lit(current)).alias("present_in"),
        (F.col("n_base") + F.col("n_cur")).alias("rows"),
    )


def identity_changes(df: DataFrame, entity: str, period: str, base: str, current: str, label: str, group: str) -> DataFrame:
    """Entities in both rounds whose set of labels or groups differs between them.

    Rows are reduced to distinct ``(entity, period, label, group)`` first, so
    only distinct names travel to the per-entity step.
    """
    scoped = df.where(F.col(entity).isNotNull() & F.col(period).isin(base, current)).select(entity, period, label, group).distinct()

    def names(c: str, p: str):
        return F.array_sort(F.collect_set(F.when(F.col(period) == p, F.col(c))))

    per = scoped.groupBy(entity).agg(
        F.count_if(F.col(period) == base).alias("n_base"),
        F.count_if(F.col(period) == current).alias("n_cur"),
        names(label, base).alias("base_names"),
        names(label, current).alias("current_names"),
        names(group, base).alias("base_states"),
        names(group, current).alias("current_states"),
    ).where((F.col("n_base") > 0) & (F.col("n_cur") > 0))
    name_diff = F.col("base_names") != F.col("current_names")
    state_diff = F.col("base_states") != F.col("current_states")
    changed = F.when(name_diff & state_diff, "both").when(name_diff, "name").when(state_diff, "state")
    return per.where(name_diff | state_diff).select(
        entity, "base_names", "current_names", "base_states", "current_states", changed.alias("changed")
    )


def namesakes(df: DataFrame, label: str, group: str, entity: str) -> DataFrame:
    """Labels used in two or more groups: distinct groups, distinct entities, rows."""
    scoped = df.where(F.col(label).isNotNull() & F.col(group).isNotNull())
    per = scoped.groupBy(label).agg(
        F.count_distinct(group).alias("states"), F.count_distinct(entity).alias("codes"), F.count(F.lit(1)).alias("rows")
    )
    return per.where(F.col("states") >= 2)


def name_variants(df: DataFrame, label: str, normalize) -> DataFrame:
    """Group labels by a normal form; keep forms with two or more raw spellings.

    ``normalize`` maps a string column to its normal form.  Only the distinct
    raw labels (with their row counts) are normalised, not every row.
    """
    raw = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    normed = raw.select(normalize(F.col(label)).cast(StringType()).alias("normalized_name"), label, "rows")
    grouped = normed.groupBy("normalized_name").agg(
        F.array_sort(F.collect_list(label)).alias("spellings"), F.sum("rows").alias("rows")
    )
    return grouped.where(F.size("spellings") >= 2).select("normalized_name", "spellings", "rows")
