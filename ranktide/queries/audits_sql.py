"""DuckDB reference SQL for the ``audits`` queries."""

from ranktide.queries import shared_sql as sql

SNAPSHOT_AUDIT = """
SELECT *, row_count = 10 AND page_times = 1 AND null_rows = 0 AND missing_ranks = 0 AND repeated_titles = 0 AS ok
FROM (SELECT feed_id, run_ts, count(*) AS row_count, count(DISTINCT loaded_at) AS loads,
             count(DISTINCT page_time) AS page_times,
             count(*) FILTER (page_time IS NULL OR rank_num IS NULL OR title IS NULL) AS null_rows,
             10 - count(DISTINCT rank_num) FILTER (rank_num BETWEEN 1 AND 10) AS missing_ranks,
             count(*) FILTER (rank_num NOT BETWEEN 1 AND 10) AS stray_ranks,
             count(title) - count(DISTINCT title) AS repeated_titles
      FROM topic_history GROUP BY ALL)"""

MISSED_RUNS = f"""
WITH periods AS (SELECT feed_id, min(run_ts) AS first_run, max(run_ts) AS last_run FROM topic_history GROUP BY ALL),
    grid AS (
        SELECT *, unnest(generate_series(time_bucket({sql.TEN_MINUTES}, first_run), last_run, {sql.TEN_MINUTES}))
                  AS run_ts
        FROM periods),
    missed AS (
        SELECT feed_id, run_ts, {sql.run_id("run_ts")} AS run_id,
               'input/topics/' || {sql.run_id("run_ts")} || '.csv' AS input_path,
               {sql.output_path("run_ts")} AS output_path, {sql.hour_key("run_ts")} AS hour_key,
               {sql.hour_key("run_ts - INTERVAL 1 HOUR")} AS prev_hour_key
        FROM grid ANTI JOIN topic_history USING (feed_id, run_ts) WHERE run_ts >= first_run)
SELECT *, EXISTS (FROM snapshot_files f WHERE f.feed_id = m.feed_id AND f.file_path = m.input_path) AS file_waiting
FROM missed m"""

LANDING_FILE_STATUS = f"""
WITH {sql.LANDED_CTE},
    damage AS (
        SELECT file_id, count(*) AS damaged_rows FROM ({sql.parse_file_rows("landed")})
        WHERE page_time IS NULL OR rank_num IS NULL OR title IS NULL GROUP BY ALL)
SELECT file_id, feed_id, run_ts, len(lines) AS row_count, coalesce(damaged_rows, 0) AS damaged_rows,
       CASE WHEN run_ts IS NULL THEN 'bad_name'
            WHEN len(lines) = 0 THEN 'no_rows'
            WHEN EXISTS (FROM topic_history h WHERE h.feed_id = f.feed_id AND h.run_ts = f.run_ts)
                 THEN 'already_loaded'
            WHEN file_id IN (SELECT file_id FROM {sql.first_file_per_run("arrived_at, file_id")}) THEN 'pending'
            ELSE 'superseded' END AS status
FROM landed f LEFT JOIN damage USING (file_id)"""

WINDOW_COVERAGE = f"""
SELECT feed_id, run_ts, count(used) AS rows_seen, count(*) FILTER (used) AS rows_used,
       count(DISTINCT page_time) FILTER (used) AS page_times,
       date_sub('second', min(page_time) FILTER (used), max(page_time) FILTER (used)) AS span_seconds,
       coalesce(min(page_time) FILTER (used) = max(page_time) FILTER (NOT used), false) AS cut_midway
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, run_ts ORDER BY page_time DESC NULLS LAST) <= 60 AS used
      FROM {sql.rows_seen(sql.ALL_RUNS, "topic_history")})
RIGHT JOIN {sql.ALL_RUNS} USING (feed_id, run_ts)
GROUP BY ALL"""

CLOCK_OFFSETS = """
WITH readings AS (
        SELECT feed_id, date_sub('second', run_ts, page_time) AS ahead
        FROM (SELECT DISTINCT feed_id, run_ts, page_time FROM topic_history WHERE page_time IS NOT NULL)),
    medians AS (SELECT feed_id, list(ahead ORDER BY ahead)[(count(*) + 1) // 2] AS median FROM readings GROUP BY ALL)
SELECT feed_id, count(*) AS readings, min(ahead) AS min_offset, median AS median_offset, max(ahead) AS max_offset,
       count(*) FILTER (abs(ahead - median) > 1800) AS outliers
FROM readings JOIN medians USING (feed_id) GROUP BY ALL"""

FROZEN_SOURCES = """
WITH runs AS (
        SELECT feed_id, run_ts, list_sort(list(DISTINCT to_json([CAST(rank_num AS VARCHAR), title]))) AS content
        FROM topic_history GROUP BY ALL),
    marked AS (
        SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY feed_id ORDER BY run_ts) AS differs
        FROM runs),
    stretches AS (
        SELECT feed_id, run_ts, count_if(differs) OVER (PARTITION BY feed_id ORDER BY run_ts) AS stretch FROM marked)
SELECT feed_id, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(DISTINCT run_ts) AS runs,
       count(DISTINCT page_time) = 1 AS clock_stuck
FROM stretches JOIN topic_history USING (feed_id, run_ts)
GROUP BY feed_id, stretch HAVING count(DISTINCT run_ts) >= 3"""
