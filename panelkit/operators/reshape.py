"""Wide-to-long and long-to-wide reshaping of indicator columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_indicators(
    df: DataFrame,
    keep: Sequence[str | Column],
    fields: Mapping[str, str],
    indicators: Sequence[str],
    name_col: str = "indicator",
) -> DataFrame:
    """Turn per-indicator columns into one row per indicator.

    ``fields`` maps an output field to a column-name template with ``{}`` for
    the indicator, e.g. ``{"value": "{}"}`` or ``{"n": "n_{}", "s": "s_{}"}``.
    The generator runs inside the scan's stage: no shuffle.
    """
    entries = [
        F.struct(F.lit(ind).alias(name_col), *[F.col(tpl.format(ind)).alias(f) for f, tpl in fields.items()])
        for ind in indicators
    ]
    return df.select(*keep, F.inline(F.array(*entries)))


def unpivot_panel(df: DataFrame, ids: Sequence[str], indicators: Sequence[str], name_col: str = "indicator", value_col: str = "value") -> DataFrame:
    """One row per input row and indicator column, NULL values kept."""
    return stack_indicators(df, ids, {value_col: "{}"}, indicators, name_col)


def pivot_rounds(
    df: DataFrame,
    entity: str,
    period: str,
    rounds: Mapping[str, str],
    values: Sequence[str],
    labels: Sequence[str] = (),
    prefer_suffix: str | None = None,
) -> DataFrame:
    """One wide row per entity with ``<value>_<suffix>`` for each round.

    ``rounds`` maps a period label to a column suffix.  Only entities with at
    most one row per round are kept.  ``labels`` are taken from the round of
    ``prefer_suffix`` when present, else from any other round.  A single
    aggregation on the entity key: each entity's rows are combined map-side.
    """
    aggs = []
    counts = []
    for period_value, suffix in rounds.items():
        in_round = F.col(period) == F.lit(period_value)
        cnt = f"__rows_{suffix}"
        counts.append(cnt)
        aggs.append(F.count(F.when(in_round, 1)).alias(cnt))
        for v in values:
            aggs.append(F.max(F.when(in_round, F.col(v))).alias(f"{v}_{suffix}"))
        for lab in labels:
            aggs.append(F.max(F.when(in_round, F.col(lab))).alias(f"__{lab}_{suffix}"))
    scoped = df.where(F.col(entity).isNotNull() & F.col(period).isin(list(rounds)))
    wide = scoped.groupBy(entity).agg(*aggs)
    for cnt in counts:
        wide = wide.where(F.col(cnt) <= 1)
    suffixes = list(rounds.values())
    if prefer_suffix is not None:
        suffixes = [prefer_suffix] + [s for s in suffixes if s != prefer_suffix]
    label_cols = []
    for lab in labels:
        # The preferred round's label when that round has a row, else the next round's.
        expr = None
        for s in suffixes:
            pick = F.col(f"__{lab}_{s}")
            present = F.col(f"__rows_{s}") == 1
            expr = F.when(present, pick) if expr is None else expr.when(present, pick)
        label_cols.append(expr.alias(lab))
    value_cols = [F.col(f"{v}_{s}") for v in values for s in rounds.values()]
    return wide.select(entity, *label_cols, *value_cols)
