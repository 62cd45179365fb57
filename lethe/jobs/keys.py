"""Jobs about the key set of a range purge: which documents, in which batches, what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs.defaults import SAMPLE
from lethe.operators import keys as K
from lethe.operators.cache import releasing
from lethe.operators.updates import log_failed_batches as failed_rows
from lethe.session import new_run_dir
from lethe.sources.sinks import append_table
from lethe.sources.tables import scan_table


@releasing
def select_key_range(spark: SparkSession, root: str, lo=SAMPLE["lo"], hi=SAMPLE["hi"]) -> DataFrame:
    """Document ids that exist in the root table within ``[lo, hi]``."""
    return K.select_key_range(scan_table(spark, root, "doc_master"), lo, hi)


SELECT_KEY_RANGE_SQL = "SELECT doc_id FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi}"


@releasing
def count_keys(spark: SparkSession, root: str, lo=SAMPLE["lo"], hi=SAMPLE["hi"]) -> DataFrame:
    """One row: the bounds as text, the number of documents to delete and the opening message."""
    return K.count_keys(select_key_range(spark, root, lo, hi), lo, hi)


COUNT_KEYS_SQL = """
SELECT CAST({lo} AS VARCHAR) AS min_text, CAST({hi} AS VARCHAR) AS max_text,
       count(*)::BIGINT AS total,
       'Total number of documents in range (' || CAST({lo} AS VARCHAR) || ' - ' ||
       CAST({hi} AS VARCHAR) || ') to delete:   ' || CAST(count(*) AS VARCHAR) || ' ' AS message
FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi}
"""


@releasing
def assign_batches(spark: SparkSession, root: str, lo=SAMPLE["lo"], hi=SAMPLE["hi"],
                   size=SAMPLE["batch_size"]) -> DataFrame:
    """Range ids ascending in consecutive batches of ``size``, numbered from 0."""
    return K.assign_batches(select_key_range(spark, root, lo, hi), size)


ASSIGN_BATCHES_SQL = """
SELECT doc_id, CAST(floor((row_number() OVER (ORDER BY doc_id) - 1) / {batch_size}) AS INTEGER)
       AS batch_no
FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi}
"""


@releasing
def batch_bounds(spark: SparkSession, root: str, lo=SAMPLE["lo"], hi=SAMPLE["hi"],
                 size=SAMPLE["batch_size"]) -> DataFrame:
    """Per batch: document count, lowest and highest id."""
    return K.batch_bounds(assign_batches(spark, root, lo, hi, size))


BATCH_BOUNDS_SQL = """
SELECT batch_no, count(*)::BIGINT AS doc_count, min(doc_id) AS min_doc_id,
       max(doc_id) AS max_doc_id
FROM (""" + ASSIGN_BATCHES_SQL + """) b GROUP BY batch_no
"""


@releasing
def purge_progress(spark: SparkSession, root: str, lo=SAMPLE["lo"], hi=SAMPLE["hi"],
                   size=SAMPLE["batch_size"], run_ts=SAMPLE["run_ts"]) -> DataFrame:
    """Per batch: documents cleaned so far, the total, and the progress message."""
    return K.purge_progress(batch_bounds(spark, root, lo, hi, size), run_ts)


PURGE_PROGRESS_SQL = """
WITH b AS (""" + BATCH_BOUNDS_SQL + """),
t AS (SELECT {run_ts} AS ts)
SELECT batch_no,
       CAST(sum(doc_count) OVER (ORDER BY batch_no) AS BIGINT) AS done,
       CAST(sum(doc_count) OVER () AS BIGINT) AS total,
       'CLEANED ' || CAST(sum(doc_count) OVER (ORDER BY batch_no) AS VARCHAR) || ' out of ' ||
       CAST(sum(doc_count) OVER () AS VARCHAR) || ' document(s) StartTime= ' ||
       (SELECT strftime(ts, '%b') || ' ' || lpad(CAST(day(ts) AS VARCHAR), 2, ' ') || ' ' ||
               CAST(year(ts) AS VARCHAR) || ' ' ||
               lpad(CAST(((hour(ts) + 11) % 12) + 1 AS VARCHAR), 2, ' ') || ':' ||
               strftime(ts, '%M') || CASE WHEN hour(ts) < 12 THEN 'AM' ELSE 'PM' END FROM t)
       AS message
FROM b
"""


@releasing
def next_batch(spark: SparkSession, root: str, lo=SAMPLE["lo"], hi=SAMPLE["hi"],
               n=SAMPLE["batch_size"]) -> DataFrame:
    """The ``n`` smallest ids of the range: the next batch to purge."""
    return K.next_batch(select_key_range(spark, root, lo, hi), n)


NEXT_BATCH_SQL = """
SELECT doc_id FROM doc_master WHERE doc_id BETWEEN {lo} AND {hi} ORDER BY doc_id LIMIT {batch_size}
"""


@releasing
def remaining_keys(spark: SparkSession, root: str, lo=SAMPLE["lo"], hi=SAMPLE["hi"]) -> DataFrame:
    """Range ids not covered by any successful earlier batch attempt, so a run can resume."""
    attempts = scan_table(spark, root, "purge_attempts")
    return K.remaining_keys(select_key_range(spark, root, lo, hi), attempts)


REMAINING_KEYS_SQL = """
SELECT k.doc_id FROM doc_master k
WHERE k.doc_id BETWEEN {lo} AND {hi}
  AND NOT EXISTS (SELECT 1 FROM purge_attempts a
                  WHERE a.error_message IS NULL AND a.ended_at IS NOT NULL
                    AND k.doc_id BETWEEN a.min_doc_id AND a.max_doc_id)
"""


@releasing
def expand_group_keys(spark: SparkSession, root: str, lo=SAMPLE["lo"], hi=SAMPLE["hi"]) -> DataFrame:
    """Membership ids whose document or group head is in the range's key set (one hop)."""
    keys = K.range_keys(scan_table(spark, root, "doc_master"), lo, hi)
    return K.expand_group_keys(scan_table(spark, root, "doc_gsp"), keys)


EXPAND_GROUP_KEYS_SQL = """
SELECT DISTINCT g.gsp_id FROM doc_gsp g
WHERE EXISTS (SELECT 1 FROM doc_master m WHERE m.doc_id BETWEEN {lo} AND {hi}
              AND (m.doc_id = g.doc_id OR m.doc_id = g.gsp_group_id))
"""


@releasing
def log_failed_batches(spark: SparkSession, root: str, failure_log: str | None = None) -> DataFrame:
    """The seven-column failure log, one row per failed batch attempt, appended to the log.

    The rows are appended to ``failure_log`` (a new log folder by default); earlier rows are
    never rewritten. The result is read back from this run's appended files.
    """
    rows = failed_rows(scan_table(spark, root, "purge_attempts"))
    target = failure_log or new_run_dir(spark, "failure-log")
    run_id = new_run_dir(spark, "append").rsplit("/", 1)[-1]
    append_table(rows.withColumn("run_id", F.lit(run_id)), target, partition_by=["run_id"])
    back = spark.read.parquet(target)
    return back.where(F.col("run_id") == run_id).drop("run_id")


LOG_FAILED_BATCHES_SQL = """
SELECT attempt_id,
       CASE script WHEN 1 THEN 'Normal' WHEN 2 THEN 'spArchivedDeleteArchiveDocs_II' END
           AS script_name,
       CAST(doc_count AS BIGINT) AS document_count, min_doc_id, max_doc_id,
       ended_at AS action_date,
       CAST(floor(epoch_us(ended_at) / 1000000) - floor(epoch_us(started_at) / 1000000) AS BIGINT)
           AS duration,
       error_message AS info_message
FROM purge_attempts WHERE error_message IS NOT NULL
"""
