"""The state scorecard kept current from corrections alone, with its figures at every month's end.

The first start sums the current round once, by state and by district.  After
that each micro-batch looks up only the districts it corrects and logs what
their corrections replace.  Sums and counts can be taken back, so a figure is
its first sum plus the differences that corrections made up to then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelkit.functions.exact import rounded
from panelkit.operators.joins import join_null_safe
from panelkit.operators.reshape import stack_indicators
from panelkit.operators.revisions import normalized_indicator
from panelkit.plans.health import CURRENT
from panelkit.plans.publish import computed_once
from panelkit.plans.states import SNAPSHOT_METRICS
from panelkit.schema import CODE, DISTRICT, STATE, VALUE_TYPE, YEAR
from panelkit.streaming.panel_parts import keep_once, keep_parts, kept, touched_parts
from panelkit.streaming.update_log import append_batch, latest_rows, read_log

METRICS = list(SNAPSHOT_METRICS.values())
TOTAL = T.DecimalType(19, 2)

#: A message and what it replaces: the rows of its district in a state, those with a value, and their sum.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField(CODE, T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", VALUE_TYPE),
        T.StructField(STATE, T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", TOTAL),
    ]
)


def _sums() -> list[Column]:
    return [f(c).alias(f"{name}__{c}") for c in METRICS for name, f in (("n", F.count), ("total", lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)))]


def start_scorecard(panel: DataFrame, feed: DataFrame, out_dir: str) -> StreamingQuery:
    """Log every message's first delivery with the panel values that it replaces."""
    current = panel.where(F.col(YEAR) == F.lit(CURRENT))
    keep_once(current.groupBy(STATE).agg(F.count_distinct(DISTRICT).alias("total_districts"), *_sums()), f"{out_dir}/states")
    keep_parts(current.groupBy(CODE, STATE).agg(F.count(F.lit(1)).alias("rows"), *_sums()), f"{out_dir}/districts")
    first = F.min(F.struct("received_at", CODE, YEAR, "indicator", "value", "revised_at")).alias("m")

    def log(changed: DataFrame, batch_id: int) -> None:
        name = normalized_indicator()
        metric = F.when(name.isin(METRICS) & (F.col(YEAR) == F.lit(CURRENT)), name).alias("metric")
        with computed_once(changed.select("revision_id", "m.*").select("revision_id", "received_at", "revised_at", CODE, metric, "value")) as messages:
            found = touched_parts(messages.where(F.col("metric").isNotNull()), f"{out_dir}/districts")
            replaced = stack_indicators(found, [CODE, STATE, "rows"], {"n": "n__{}", "total": "total__{}"}, METRICS, "metric")
            append_batch(messages.join(replaced, [CODE, "metric"], "left").select(*LOG_SCHEMA.fieldNames()), batch_id, f"{out_dir}/messages")

    query = feed.groupBy("revision_id").agg(first).writeStream.outputMode("update").foreachBatch(log)
    query = query.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_scorecards(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per month and state: the scorecard as it stood at the month's end, UTC.

    Months run from the first delivery to the last, those without messages
    included.  Only the log is read, and of it only what changes a figure is
    ordered: per corrected cell, the latest revision of each month.
    """
    log = latest_rows(read_log(spark, f"{out_dir}/messages", LOG_SCHEMA), ["revision_id"])
    log = log.withColumn("month", F.date_trunc("month", "received_at").cast("date"))
    first, last = log.agg(F.min("month"), F.max("month")).first()
    cell = [CODE, "metric", STATE]
    winner = F.max(F.struct("revised_at", "revision_id", "value")).alias("w")
    months = log.where(F.col("rows").isNotNull()).groupBy(*cell, "month").agg(winner, *(F.first(c).alias(c) for c in ("rows", "n", "total")))
    by_month = Window.partitionBy(*cell).orderBy("month")
    value = F.max("w").over(by_month)["value"]  # the latest revision known by then
    held = F.when(value.isNotNull(), F.col("rows")).otherwise(0)
    states = months.select(*cell, "month", (held - F.col("n")).alias("n"), (F.coalesce(value * F.col("rows"), F.lit(0)) - F.col("total")).cast(TOTAL).alias("total"))
    before = lambda c: F.coalesce(F.lag(c).over(by_month), F.lit(0))
    steps = states.select(STATE, "month", "metric", (F.col("n") - before("n")).alias("n"), (F.col("total") - before("total")).alias("total"))
    changes = [F.sum(F.when(F.col("metric") == c, F.col(k))).alias(f"{k}_of_{c}") for c in METRICS for k in ("n", "total")]
    listed = F.explode(F.expr(f"sequence(date'{first}', date'{last}', interval 1 month)") if first else F.array().cast("array<date>"))
    grid = kept(spark, f"{out_dir}/states").withColumn("month", listed)
    rows = join_null_safe(grid, steps.groupBy(STATE, "month").agg(*changes), [STATE, "month"], "left")
    so_far = Window.partitionBy(STATE).orderBy("month")
    now = lambda k, c: F.col(f"{k}__{c}") + F.coalesce(F.sum(f"{k}_of_{c}").over(so_far), F.lit(0))
    means = [rounded(F.try_divide(now("total", c).cast(TOTAL), now("n", c)), 1).alias(name) for name, c in SNAPSHOT_METRICS.items()]
    return rows.select("month", STATE, "total_districts", *means)
