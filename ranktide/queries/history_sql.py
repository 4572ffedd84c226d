"""DuckDB reference SQL for the ``history`` queries."""

from ranktide.queries import shared_sql as sql
from ranktide.queries.history import DEFAULT_CUTOFFS

LOAD_SNAPSHOT_FILES = f"WITH {sql.LOADED_CTE} SELECT {sql.HISTORY_COLUMNS} FROM loaded"

APPEND_FILES_UNQUOTED = f"""
WITH {sql.LANDED_CTE}
SELECT {sql.HISTORY_COLUMNS}
FROM ({sql.parse_file_rows("landed", lambda line, index: f"split_part({line}, ',', {index + 1})")})
WHERE run_ts IS NOT NULL"""

RESUME_PENDING_RUNS = f"""
WITH {sql.LOADED_CTE},
    boards AS ({sql.boards("(SELECT DISTINCT feed_id, run_ts FROM new_rows)", "loaded")})
SELECT feed_id, run_ts, {sql.digest("titles")} AS text, {sql.output_path("run_ts")} AS output_path
FROM (SELECT feed_id, run_ts, list(title ORDER BY position) AS titles FROM boards GROUP BY ALL)"""

REPLACE_RECRAWLED_RUNS = f"""
WITH {sql.LANDED_CTE},
    newest AS ({sql.parse_file_rows(sql.first_file_per_run("arrived_at DESC, file_id DESC"))})
SELECT {sql.HISTORY_COLUMNS} FROM topic_history ANTI JOIN newest USING (feed_id, run_ts)
UNION ALL
SELECT {sql.HISTORY_COLUMNS} FROM newest"""

COMPACT_HISTORY = """
SELECT DISTINCT * FROM topic_history QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY feed_id, run_ts)"""

REPAIR_MIDNIGHT_TIMES = """
SELECT * REPLACE (CASE WHEN repaired THEN page_time - INTERVAL 12 HOUR ELSE page_time END AS page_time)
FROM (SELECT *, coalesce(hour(page_time) = 12 AND page_time BETWEEN run_ts + INTERVAL 20 HOUR
                                                                AND run_ts + INTERVAL 22 HOUR, false) AS repaired
      FROM topic_history)"""

REPARTITION_BY_LOCAL_HOUR = f"""
SELECT feed_id, {sql.hour_key("local_ts")} AS hour_key, count(*) AS row_count, count(DISTINCT local_ts) AS runs,
       min(local_ts) AS first_run_ts,
       count(*) FILTER (date_trunc('hour', page_time) <> date_trunc('hour', local_ts)) AS off_hour_rows
FROM (SELECT feed_id, page_time, run_ts + INTERVAL 9 HOUR AS local_ts FROM topic_history)
GROUP BY ALL"""

MERGE_TITLE_TOTALS = """
SELECT feed_id, title, count(*) AS count_title, avg(rank_num) AS avg_rank, min(run_ts) AS first_run_ts,
       max(run_ts) AS last_run_ts, count(DISTINCT CAST(loaded_at AS DATE)) AS batches
FROM topic_history WHERE title IS NOT NULL GROUP BY ALL"""

IMPORT_SINGLE_FEED = f"""
SELECT feed_id, hour_start + coalesce(minute(time) // 10, 0) * {sql.TEN_MINUTES} AS run_ts, time AS page_time,
       rank AS rank_num, title, hour AS hour_key, run_ts AS loaded_at
FROM (SELECT *, {sql.extract_run_ts("hour", "^", "$")} AS hour_start FROM single_feed_history)
WHERE hour = {sql.hour_key("hour_start")}"""

EXPIRE_HISTORY = f"""
SELECT CASE WHEN hour_key < '{max(DEFAULT_CUTOFFS)}' THEN 'summary' ELSE 'history' END AS store, feed_id,
       {sql.LOCAL_DAY} AS local_day, title, count(*) AS row_count, avg(rank_num) AS avg_rank
FROM topic_history GROUP BY ALL"""
