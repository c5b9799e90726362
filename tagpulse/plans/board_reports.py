"""Reports over ``stored_boards``, the leaderboards that the jobs stored for each dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import boards as B
from tagpulse.plans.feed_reports import origin_micros
from tagpulse.session import work_path
from tagpulse.sources.sinks import write_table
from tagpulse.sources.tables import read_table


def board_history_compacted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every board's history as periods without change, stored in place of the rows they cover."""
    periods = B.merge_periods(None, read_table(spark, base_dir, "stored_boards"))
    return write_table(periods, work_path(spark, "board-periods"))


def board_push_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each change of a stored board, the micro-batches until its dashboard's log shows it."""
    periods = B.merge_periods(None, read_table(spark, base_dir, "stored_boards"))
    return B.push_lags(periods, read_table(spark, base_dir, "snapshot_log"), origin_micros())


BOARD_HISTORY_COMPACTED_SQL = """
WITH marked AS (
  SELECT *, (row_number() OVER w = 1 OR labels IS DISTINCT FROM lag(labels) OVER w
             OR counts IS DISTINCT FROM lag(counts) OVER w) AS starts
  FROM stored_boards WINDOW w AS (PARTITION BY board_id ORDER BY stored_seq)
), runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY board_id ORDER BY stored_seq) AS run FROM marked)
SELECT board_id, min(stored_seq) AS first_seq, max(stored_seq) AS last_seq,
       arg_min(batch_id, stored_seq) AS first_batch_id, arg_max(batch_id, stored_seq) AS last_batch_id,
       arg_min(labels, stored_seq) AS labels, arg_min(counts, stored_seq) AS counts
FROM runs GROUP BY board_id, run
"""
