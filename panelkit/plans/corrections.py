"""Correction-feed reports: deduplicated feed, quarantine, cell history, corrected panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import revisions as rev
from panelkit.plans.health import panel
from panelkit.plans.states import _snapshot_sql, snapshot_of
from panelkit.schema import INDICATORS
from panelkit.sources.tables import read_revisions

# Moment at which the panel is reconstructed by default.
AS_OF_DEFAULT = "2021-01-01T00:00:00Z"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_revisions(spark, data_dir)


def corrected_panel(panel_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """The panel with every revised cell set to its winning correction."""
    winners = rev.cell_winners(rev.usable_revisions(feed_df))
    return rev.apply_winners(panel_df, winners, INDICATORS)


def revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey panel with the correction feed applied (lazy; see ``jobs.publish_revision_merge``)."""
    return corrected_panel(panel(spark, data_dir), feed(spark, data_dir))


def _sql_norm(col: str = "indicator") -> str:
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


_IND_LIST = ", ".join(f"'{c}'" for c in INDICATORS)


def first_delivery_sql(where: str = "TRUE") -> str:
    """SQL: one row per message, the content of its first delivery."""
    return f"""
(SELECT * EXCLUDE (rn) FROM (
   SELECT *, ROW_NUMBER() OVER (PARTITION BY revision_id ORDER BY received_at, value NULLS FIRST) AS rn
   FROM panel_revisions WHERE {where}) WHERE rn = 1)
"""


def _usable_sql(where: str = "TRUE") -> str:
    return f"""
(SELECT * FROM (SELECT revision_id, district_code, year, {_sql_norm()} AS name, value, revised_at
                FROM {first_delivery_sql(where)}) WHERE name IN ({_IND_LIST}))
"""


def _winners_sql(where: str = "TRUE") -> str:
    return f"""
(SELECT district_code, year, name, value, revised_at, revision_id FROM (
   SELECT *, ROW_NUMBER() OVER (PARTITION BY district_code, year, name ORDER BY revised_at DESC, revision_id DESC) AS rn
   FROM {_usable_sql(where)})
 WHERE rn = 1)
"""


def _merge_sql(where: str = "TRUE") -> str:
    wide = ", ".join(
        f"MAX(CASE WHEN name = '{c}' THEN 1 END) AS has__{c}, MAX(CASE WHEN name = '{c}' THEN value END) AS v__{c}"
        for c in INDICATORS
    )
    fixed = ", ".join(f"CASE WHEN w.has__{c} = 1 THEN w.v__{c} ELSE p.{c} END AS {c}" for c in INDICATORS)
    return f"""
SELECT p.year, p.state_name, p.district_name, p.district_code, {fixed}
FROM district_panel p
LEFT JOIN (SELECT district_code, year, {wide} FROM {_winners_sql(where)} GROUP BY district_code, year) w
  ON p.district_code = w.district_code AND p.year = w.year
"""


REVISION_MERGE_SQL = _merge_sql()


def panel_as_of(spark: SparkSession, data_dir: str, moment: str = AS_OF_DEFAULT) -> DataFrame:
    """The corrected panel as known at ``moment``: messages received later are ignored."""
    known = feed(spark, data_dir).where(F.col("received_at") <= F.lit(moment).cast("timestamp"))
    return corrected_panel(panel(spark, data_dir), known)


PANEL_AS_OF_SQL = _merge_sql("received_at <= TIMESTAMP '2021-01-01 00:00:00'")


def revision_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction messages that cannot be applied, one per id, with the reason."""
    return rev.unusable_revisions(feed(spark, data_dir), panel(spark, data_dir), INDICATORS)


REVISION_QUARANTINE_SQL = f"""
WITH m AS (SELECT revision_id, district_code, year, indicator FROM {first_delivery_sql()}),
k AS (SELECT DISTINCT district_code, year FROM district_panel WHERE district_code IS NOT NULL AND year IS NOT NULL)
SELECT m.revision_id, m.district_code, m.year, m.indicator,
       CASE WHEN {_sql_norm("m.indicator")} NOT IN ({_IND_LIST}) THEN 'unknown_indicator' ELSE 'no_panel_row' END AS reason
FROM m LEFT JOIN k ON m.district_code = k.district_code AND m.year = k.year
WHERE {_sql_norm("m.indicator")} NOT IN ({_IND_LIST}) OR k.district_code IS NULL
"""


def revision_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable revision with the interval during which its value held."""
    return rev.cell_history(rev.usable_revisions(feed(spark, data_dir)))


REVISION_CELL_HISTORY_SQL = f"""
SELECT district_code, year, name AS indicator, revision_id, value, revised_at AS valid_from,
       LEAD(revised_at) OVER w AS valid_to, LEAD(revised_at) OVER w IS NULL AS is_current
FROM {_usable_sql()}
WINDOW w AS (PARTITION BY district_code, year, name ORDER BY revised_at, revision_id)
"""


def revision_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction feed reduced to one row per message, with first and last arrival and deliveries."""
    return rev.dedup_messages(feed(spark, data_dir))


REVISION_DEDUP_SQL = f"""
SELECT f.revision_id, f.district_code, f.year, f.indicator, f.value, f.revised_at, a.first_received_at,
       a.last_received_at, a.deliveries
FROM {first_delivery_sql()} f
JOIN (SELECT revision_id, MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at,
             COUNT(*) AS deliveries FROM panel_revisions GROUP BY revision_id) a ON a.revision_id = f.revision_id
"""


def revised_group_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-round state scorecard recomputed on the corrected panel."""
    return snapshot_of(revision_merge(spark, data_dir))


REVISED_GROUP_SNAPSHOT_SQL = _snapshot_sql(f"({_merge_sql()})")



def revision_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch of the correction feed: volume, redeliveries and how late its new messages arrived.

    Shows whether a feed source is resending old messages and how long
    corrections wait between being made and first reaching the panel.
    """
    return rev.delivery_lag(feed(spark, data_dir))


REVISION_DELIVERY_LAG_SQL = """
WITH f AS (SELECT revision_id, MIN(received_at) AS first_rx FROM panel_revisions GROUP BY revision_id),
r AS (SELECT p.batch_id, p.revision_id, p.revised_at, p.received_at, f.first_rx
      FROM panel_revisions p JOIN f ON p.revision_id = f.revision_id),
b AS (SELECT batch_id, COUNT(*) AS deliveries, COUNT(DISTINCT revision_id) AS messages,
             COUNT(*) FILTER (WHERE received_at > first_rx) AS redelivered FROM r GROUP BY batch_id),
x AS (SELECT batch_id, COUNT(*) AS first_deliveries,
             AVG(epoch_us(received_at) - epoch_us(revised_at)) / 1e6 AS mean_lag_seconds,
             MAX(epoch_us(received_at) - epoch_us(revised_at)) / 1e6 AS max_lag_seconds,
             COUNT(*) FILTER (WHERE received_at > revised_at + INTERVAL 24 HOUR) AS late_messages
      FROM (SELECT DISTINCT batch_id, revision_id, revised_at, received_at FROM r WHERE received_at = first_rx) GROUP BY batch_id)
SELECT b.batch_id, b.deliveries, b.messages, COALESCE(x.first_deliveries, 0) AS first_deliveries, b.redelivered,
       x.mean_lag_seconds, x.max_lag_seconds, COALESCE(x.late_messages, 0) AS late_messages
FROM b LEFT JOIN x ON b.batch_id = x.batch_id
"""


def revision_cell_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each cell was revised and how soon its revisions were superseded, to find unstable sources."""
    return rev.cell_churn(rev.usable_revisions(feed(spark, data_dir)))


REVISION_CELL_CHURN_SQL = f"""
WITH n AS (SELECT *, LEAD(revised_at) OVER (PARTITION BY district_code, year, name ORDER BY revised_at, revision_id) AS next_at
           FROM {_usable_sql()}),
c AS (SELECT district_code, year, name AS indicator, COUNT(*) AS revisions,
             COUNT(*) FILTER (WHERE next_at <= revised_at + INTERVAL 24 HOUR) AS superseded_within_day
      FROM n GROUP BY ALL)
SELECT *, RANK() OVER (ORDER BY revisions DESC) AS churn_rank FROM c
"""


def revision_source_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each delivery batch's corrections were corrected again, to find batches that keep being corrected."""
    return rev.source_churn(feed(spark, data_dir))


REVISION_SOURCE_CHURN_SQL = f"""
WITH n AS (SELECT revision_id, revised_at, LEAD(revised_at) OVER (PARTITION BY district_code, year, name ORDER BY revised_at, revision_id) AS next_at
           FROM {_usable_sql()}),
b AS (SELECT revision_id, ARG_MIN(batch_id, received_at) AS batch_id FROM panel_revisions GROUP BY revision_id),
c AS (SELECT b.batch_id, COUNT(*) AS revisions, COUNT(next_at) AS superseded,
             COUNT(*) FILTER (WHERE next_at <= revised_at + INTERVAL 24 HOUR) AS superseded_within_day
      FROM n JOIN b ON n.revision_id = b.revision_id GROUP BY b.batch_id)
SELECT *, RANK() OVER (ORDER BY superseded DESC) AS churn_rank FROM c
"""
