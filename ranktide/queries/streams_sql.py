"""DuckDB reference SQL for the ``streams`` queries, expressed as batch queries over the full tables."""

from ranktide.queries import shared_sql as sql

_ARRIVED_NO_LATER = (
    "(h.file_id IS NULL OR (h.loaded_at, h.file_id) <= (r.loaded_at, r.file_id))"
)

STREAM_INGEST = (
    f"WITH {sql.FIRST_ROWS_CTE} SELECT {sql.HISTORY_COLUMNS} FROM first_rows"
)

STREAM_LEADERBOARD = f"""
WITH {sql.LOADED_CTE}
{sql.boards("(SELECT DISTINCT feed_id, run_ts, loaded_at, file_id FROM new_rows)", "loaded", _ARRIVED_NO_LATER)}"""

STREAM_CHANGES = f"""
WITH {sql.REPORT_FILES_CTE},
    accepted AS (
        SELECT * FROM report_files WHERE layout = 'current'
        QUALIFY coalesce(run_ts > max(run_ts) OVER (
            PARTITION BY feed_id ORDER BY written_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT feed_id, run_ts, file_id, {sql.digest("titles")} AS text
FROM accepted QUALIFY titles IS DISTINCT FROM lag(titles) OVER (PARTITION BY feed_id ORDER BY run_ts)"""

STREAM_DELIVER = f"""
WITH {sql.DECODED_CTE}, {sql.LATEST_COMMITS_CTE}
SELECT partition_id, msg_offset, feed_id, text, output_path
FROM valid LEFT JOIN (FROM latest_commits WHERE group_name = 'kakao_message_server') USING (topic, partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset"""

STREAM_UNIQUE_DIGESTS = f"""
WITH {sql.DECODED_CTE}
SELECT feed_id, output_path, partition_id, msg_offset, appended_at, text
FROM valid WHERE feed_id IS NOT NULL AND output_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, output_path ORDER BY appended_at, partition_id, msg_offset) = 1"""

STREAM_SLIDING_TRENDS = f"""
WITH punctual AS (SELECT * FROM topic_history WHERE loaded_at <= run_ts + INTERVAL 30 MINUTE)
{sql.top_ten(sql.explode_sliding_windows("punctual"), "feed_id, window_end")}"""

STREAM_CLOSED_WINDOWS = f"""
WITH punctual AS (SELECT * FROM topic_history WHERE loaded_at <= run_ts + INTERVAL 30 MINUTE)
SELECT * FROM ({sql.top_ten(sql.explode_sliding_windows("punctual"), "feed_id, window_end")})
WHERE window_end <= (SELECT max(loaded_at) - INTERVAL 30 MINUTE FROM punctual)"""

STREAM_CURRENT_LISTS = """
WITH newest AS (
        SELECT * FROM topic_history
        QUALIFY rank() OVER (PARTITION BY feed_id ORDER BY run_ts DESC, loaded_at DESC) = 1)
SELECT feed_id, run_ts, loaded_at,
       coalesce(list(title ORDER BY best_rank NULLS LAST, title) FILTER (title IS NOT NULL), []) AS titles
FROM (SELECT feed_id, run_ts, loaded_at, title, min(rank_num) AS best_rank FROM newest GROUP BY ALL)
GROUP BY ALL"""

STREAM_NEW_TITLES = """
SELECT * FROM (
    SELECT feed_id, title, loaded_at, min(rank_num) AS rank_num FROM topic_history WHERE title IS NOT NULL GROUP BY ALL)
QUALIFY coalesce(
    loaded_at > lag(loaded_at) OVER (PARTITION BY feed_id, title ORDER BY loaded_at) + INTERVAL 60 MINUTE, true)"""

STREAM_SILENT_FEEDS = """
WITH loads AS (
        SELECT feed_id, loaded_at AS last_load_at,
               lead(loaded_at) OVER (PARTITION BY feed_id ORDER BY loaded_at) AS resumed_at,
               max(loaded_at) OVER () AS clock
        FROM (SELECT DISTINCT feed_id, loaded_at FROM topic_history))
SELECT feed_id, last_load_at, resumed_at,
       date_sub('second', last_load_at, coalesce(resumed_at, clock)) AS silent_seconds
FROM loads WHERE coalesce(resumed_at, clock) > last_load_at + INTERVAL 30 MINUTE"""
