"""DuckDB reference SQL for the ``steps`` queries. The page steps are omitted because they require HTML parsing."""

from ranktide.queries import reports_sql
from ranktide.queries import shared_sql as sql
from ranktide.queries.boards import DEFAULT_AS_OF

_AS_OF = f"TIMESTAMP '{DEFAULT_AS_OF}'"
_ENTRY_COLUMNS = "page_time, rank_num, title"
_FILE_ORDER = "page_time NULLS FIRST, rank_num NULLS FIRST, title NULLS FIRST"

RUN_TS_FROM_PATH = f"""
WITH {sql.LANDED_CTE} SELECT file_id, file_path, run_ts FROM landed JOIN snapshot_files USING (file_id)"""

SNAPSHOT_CSV_SCAN = f"""
WITH {sql.LANDED_CTE}
SELECT file_id, feed_id, run_ts, {_ENTRY_COLUMNS} FROM ({sql.parse_file_rows("landed")}) WHERE run_ts IS NOT NULL"""

STAGE_OVERWRITE = f"WITH {sql.FIRST_ROWS_CTE} SELECT feed_id, run_ts, {_ENTRY_COLUMNS} FROM first_rows"

SNAPSHOT_SORT = f"""
SELECT feed_id, run_ts,
       CAST(row_number() OVER (PARTITION BY feed_id, run_ts ORDER BY {_FILE_ORDER}) AS INTEGER) AS line_no, {_ENTRY_COLUMNS}
FROM ({STAGE_OVERWRITE})"""

SNAPSHOT_CSV_SINK = rf"""
SELECT feed_id, 'input/topics/' || {sql.run_id("run_ts")} || '.csv' AS file_path,
       'time,rank,title' || chr(10) || string_agg(
           concat(page_time, ',', rank_num, ',',
                  CASE WHEN regexp_matches(title, '[",\r]') THEN '"' || replace(title, '"', '""') || '"' ELSE title END,
                  chr(10)),
           '' ORDER BY {_FILE_ORDER}) AS file_text
FROM ({STAGE_OVERWRITE}) GROUP BY feed_id, run_ts"""

APPEND_HOUR_PARTITION = (
    f"WITH {sql.FIRST_ROWS_CTE} SELECT {sql.HISTORY_COLUMNS} FROM first_rows"
)

CREATE_HISTORY_TABLE = (
    "SELECT hour_key, count(*) AS row_count FROM topic_history GROUP BY ALL"
)

HISTORY_SCAN = f"SELECT {sql.HISTORY_COLUMNS} FROM topic_history"

RUN_ID_AND_PATHS = f"""
SELECT *, {sql.run_id("run_ts")} AS run_id, 'input/topics/' || run_id || '.csv' AS input_path,
       {sql.output_path("run_ts")} AS output_path
FROM {sql.ALL_RUNS}"""

HOUR_KEYS = f"""
SELECT *, {sql.hour_key("run_ts")} AS hour_key, {sql.hour_key("run_ts - INTERVAL 1 HOUR")} AS prev_hour_key
FROM {sql.ALL_RUNS}"""

RECENT_PARTITIONS = f"""
SELECT * FROM topic_history
WHERE run_ts <= {_AS_OF} AND hour_key IN ({sql.hour_key(_AS_OF)}, {sql.hour_key(f"{_AS_OF} - INTERVAL 1 HOUR")})"""

LATEST_N_ROWS = f"""
SELECT feed_id, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY {sql.NEWEST_FIRST}) AS INTEGER) AS position,
       {_ENTRY_COLUMNS}
FROM ({RECENT_PARTITIONS}) QUALIFY position <= 60"""

PROJECT_RANK_TITLE = f"SELECT feed_id, rank_num, title FROM ({LATEST_N_ROWS})"

_RANKING = sql.rank_titles(f"({PROJECT_RANK_TITLE})", "feed_id")

TITLE_COUNT = f"SELECT feed_id, title, count_title FROM ({_RANKING})"

TITLE_AVG_RANK = f"SELECT feed_id, title, avg(rank_num) AS avg_rank FROM ({PROJECT_RANK_TITLE}) GROUP BY ALL"

APPEARANCE_PCT = f"SELECT feed_id, title, count_title, appearance_pct FROM ({_RANKING})"

ROUND_AVG_RANK = f"SELECT feed_id, title, avg_rank FROM ({_RANKING})"

RESULT_POSITION = f"SELECT * EXCLUDE (count_title) FROM ({_RANKING})"

TOP_K_TITLES = f"{RESULT_POSITION} WHERE position <= 10"

REPORT_LABELS = f"""
SELECT feed_id, position, title AS "최근 1시간 인기 검색어", appearance_pct AS "출현비율(%)", avg_rank AS "평균순위"
FROM ({TOP_K_TITLES})"""

RESULT_CSV_SCAN = f"""
SELECT * EXCLUDE (layout, count_title) FROM ({reports_sql.RESULT_HISTORY_SCAN}) WHERE layout = 'current'"""

RESULT_CSV_SINK = RESULT_CSV_SCAN

DISPLAY_TIME = f"""
SELECT feed_id, run_ts, strftime(run_ts, '%y/%m/%d %H:%M:%S') AS shown FROM ({reports_sql.PUBLISH_DIGESTS})"""

FORMAT_LINE = f"""
SELECT feed_id, run_ts, position, printf('%2d.  %s', position, coalesce(title, '')) AS line FROM ({RESULT_CSV_SCAN})"""

ORDERED_LINE_CONCAT = f"""
SELECT feed_id, run_ts, coalesce(string_agg(line, chr(10) ORDER BY position), '') AS body
FROM ({DISPLAY_TIME}) LEFT JOIN ({FORMAT_LINE}) USING (feed_id, run_ts) GROUP BY ALL"""

RENDER_DIGEST = f"SELECT feed_id, run_ts, text FROM ({reports_sql.PUBLISH_DIGESTS})"

ENVELOPE_ENCODE = f"""
SELECT feed_id, run_ts, CAST(json_object('text', text, 'output_path', output_path) AS VARCHAR) AS envelope
FROM ({reports_sql.PUBLISH_DIGESTS})"""

JSON_MESSAGE_SINK = f"""
SELECT feed_id, run_ts, 'recent_topics' AS topic, CAST(NULL AS VARCHAR) AS key, envelope AS value
FROM ({ENVELOPE_ENCODE})"""

TEXT_MESSAGE_SINK = f"""
WITH {sql.REPORTS_CTE}
SELECT feed_id, run_ts, 'kakao_alarm' AS topic, CAST(NULL AS VARCHAR) AS key, {sql.two_hour_digest("titles")} AS value
FROM reports WHERE layout = 'legacy'"""

MESSAGE_SOURCE = """
SELECT DISTINCT topic, partition_id, msg_offset, appended_at, feed_id, msg_key, msg_value
FROM message_log WHERE topic = 'recent_topics'"""

ENVELOPE_DECODE = f"""
WITH {sql.DECODED_CTE}
SELECT partition_id, msg_offset, reason, text, output_path
FROM message_log JOIN decoded USING (topic, partition_id, msg_offset) WHERE topic = 'recent_topics'"""
