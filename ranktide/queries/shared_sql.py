"""DuckDB SQL fragments shared by the reference queries. Most are CTEs for use in a ``WITH`` clause."""

TEN_MINUTES = "INTERVAL 10 MINUTE"
LOCAL_DAY = "CAST(run_ts + INTERVAL 9 HOUR AS DATE)"
HOUR_START = "CAST(date_trunc('hour', run_ts) AS TIMESTAMP)"
NEWEST_FIRST = "page_time DESC NULLS LAST, rank_num NULLS FIRST, title NULLS FIRST"
BOARD_ORDER = "appearance_pct DESC, avg_rank NULLS FIRST, title NULLS FIRST"
HISTORY_COLUMNS = "feed_id, run_ts, page_time, rank_num, title, hour_key, loaded_at"


def hour_key(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d_%H-00-00')"


def run_id(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d_%H-%M-%S')"


def output_path(timestamp: str) -> str:
    return f"'output/recent_topics/' || {run_id(timestamp)}"


def extract_run_ts(path: str, prefix_pattern: str, suffix_pattern: str) -> str:
    """Build SQL that parses the run id between the two regex patterns in ``path`` as a timestamp."""
    pattern = prefix_pattern + r"(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)" + suffix_pattern
    return f"try_strptime(regexp_extract({path}, '{pattern}', 1), '%Y-%m-%d_%H-%M-%S')"


def try_cast_integer(text: str, data_type: str = "INTEGER") -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN TRY_CAST({text} AS {data_type}) END"


def csv_field(line: str, index: int) -> str:
    """Build SQL that extracts and unquotes the CSV field at zero-based ``index``. A missing field is an empty string."""
    field_pattern = '"(?:[^"]|"")*"|[^,"]*'
    raw = f"regexp_extract({line}, '^(?:(?:{field_pattern}),){{{index}}}({field_pattern})(?:,|$)', 1)"
    return f"""CASE WHEN starts_with({raw}, '"') THEN replace(({raw})[2:-2], '""', '"') ELSE {raw} END"""


def digest(
    titles: str, heading: str = "[최근 1시간 인기 검색어] \n기준시간: ", width: int = 2
) -> str:
    line = f"printf('%{width}d.  %s', place, coalesce(entry, ''))"
    lines = f"coalesce(array_to_string(list_transform({titles}, lambda entry, place: {line}), chr(10)), '')"
    return f"'{heading}' || strftime(run_ts, '%y/%m/%d %H:%M:%S') || ' ' || chr(10) || {lines}"


def two_hour_digest(titles: str) -> str:
    return digest(titles, heading="[최근 2시간 내 인기 검색어 순위] \n", width=1)


def rank_titles(relation: str, keys: str) -> str:
    """Build SQL that scores and ranks all titles in ``relation``, partitioned by ``keys``."""
    return f"""
        SELECT {keys}, CAST(row_number() OVER (PARTITION BY {keys} ORDER BY {BOARD_ORDER}) AS INTEGER) AS position,
               title, count_title, appearance_pct, avg_rank
        FROM (SELECT {keys}, title, count(title) AS count_title,
                     round(count(title) * 1000 / 6) / 10 AS appearance_pct,
                     round(sum(rank_num) * 10 / count(rank_num)) / 10 AS avg_rank
              FROM {relation} GROUP BY ALL)"""


def top_ten(relation: str, keys: str) -> str:
    return f"SELECT * EXCLUDE (count_title) FROM ({rank_titles(relation, keys)}) WHERE position <= 10"


def latest_sixty_rows(relation: str, keys: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {NEWEST_FIRST}) <= 60)"


def rows_seen(runs: str, history: str, condition: str = "true") -> str:
    """Build a point-in-time join of each run ``r`` to the history rows ``h`` in its current and previous hour."""
    return f"""(
        SELECT r.feed_id, r.run_ts, h.page_time, h.rank_num, h.title
        FROM (SELECT *, unnest([{hour_key("run_ts")}, {hour_key("run_ts - INTERVAL 1 HOUR")}]) AS seen
              FROM {runs}) r
        JOIN {history} h ON h.feed_id = r.feed_id AND h.hour_key = r.seen
        WHERE h.run_ts <= r.run_ts AND {condition})"""


def boards(runs: str, history: str, condition: str = "true") -> str:
    keys = "feed_id, run_ts"
    return top_ten(latest_sixty_rows(rows_seen(runs, history, condition), keys), keys)


def explode_sliding_windows(relation: str) -> str:
    """Build SQL that explodes each row into the six one-hour sliding windows that contain it."""
    return f"""(
        SELECT *, time_bucket({TEN_MINUTES}, run_ts) + unnest(range(1, 7)) * {TEN_MINUTES} AS window_end
        FROM {relation})"""


def parse_file_rows(files: str, get_field=csv_field) -> str:
    """Build SQL that parses the lines of ``files``, a subset of ``landed``, into history rows with their ``file_id``."""
    return f"""
        SELECT feed_id, run_ts, try_strptime({get_field("line", 0)}, '%Y-%m-%d %H:%M:%S') AS page_time,
               {try_cast_integer(get_field("line", 1))} AS rank_num, nullif({get_field("line", 2)}, '') AS title,
               {hour_key("run_ts")} AS hour_key, arrived_at AS loaded_at, file_id
        FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line FROM {files})"""


def first_file_per_run(order_by: str) -> str:
    return f"""(
        SELECT * FROM landed WHERE run_ts IS NOT NULL AND len(lines) > 0
        QUALIFY row_number() OVER (PARTITION BY feed_id, run_ts ORDER BY {order_by}) = 1)"""


ALL_RUNS = "(SELECT DISTINCT feed_id, run_ts FROM topic_history)"

_DATA_LINES = r"list_filter(regexp_split_to_array(coalesce(file_text, ''), '\r?\n')[2:], lambda line: line <> '')"
_FILE_RUN_TS = extract_run_ts("file_path", "/", r"\.csv$")
_REPORT_RUN_TS = extract_run_ts(
    "file_path", "^(?:output/recent_topics|result/popular_topic)/", r"/[^/]+\.csv$"
)

LANDED_CTE = f"""
    landed AS (
        SELECT file_id, feed_id, arrived_at, {_FILE_RUN_TS} AS run_ts, {_DATA_LINES} AS lines
        FROM snapshot_files)"""

FIRST_ROWS_CTE = f"""{LANDED_CTE},
    first_rows AS ({parse_file_rows(first_file_per_run("arrived_at, file_id"))})"""

LOADED_CTE = f"""{FIRST_ROWS_CTE},
    new_rows AS (SELECT * FROM first_rows ANTI JOIN topic_history USING (feed_id, run_ts)),
    loaded AS (SELECT * FROM topic_history UNION ALL BY NAME SELECT * FROM new_rows)"""

REPORT_FILES_CTE = f"""
    report_files AS (
        SELECT *, list_transform(lines, lambda line: {csv_field("line", 0)}) AS titles
        FROM (SELECT file_id, feed_id, written_at, {_REPORT_RUN_TS} AS run_ts, {_DATA_LINES} AS lines,
                     CASE WHEN starts_with(file_path, 'output') THEN 'current' ELSE 'legacy' END AS layout
              FROM result_files WHERE file_text IS NOT NULL)
        WHERE run_ts IS NOT NULL)"""

REPORTS_CTE = f"""{REPORT_FILES_CTE},
    reports AS (
        SELECT * FROM report_files
        QUALIFY row_number() OVER (PARTITION BY feed_id, layout, run_ts ORDER BY written_at, file_id) = 1)"""

DECODED_CTE = """
    readable AS (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS document
        FROM (SELECT DISTINCT *, TRY(decode(msg_value)) AS body FROM message_log)),
    checked AS (
        SELECT *, CASE
            WHEN topic NOT IN ('recent_topics', 'kakao_alarm') THEN 'other_topic'
            WHEN msg_value IS NULL THEN 'no_value'
            WHEN body IS NULL THEN 'bad_utf8'
            WHEN topic = 'kakao_alarm' THEN NULL
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(document, '$.text') = 'VARCHAR'
                 AND json_type(document, '$.output_path') IN ('VARCHAR', 'NULL') THEN NULL
            ELSE 'bad_fields' END AS reason
        FROM readable),
    decoded AS (
        SELECT topic, partition_id, msg_offset, appended_at, feed_id, reason,
               CASE WHEN reason IS NOT NULL THEN NULL WHEN topic = 'kakao_alarm' THEN body
                    ELSE json_extract_string(document, '$.text') END AS text,
               CASE WHEN reason IS NULL AND topic = 'recent_topics'
                    THEN json_extract_string(document, '$.output_path') END AS output_path
        FROM checked),
    valid AS (SELECT * FROM decoded WHERE topic = 'recent_topics' AND reason IS NULL)"""

LATEST_COMMITS_CTE = """
    latest_commits AS (
        SELECT * FROM consumer_commits
        QUALIFY row_number() OVER (
            PARTITION BY group_name, topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1)"""

LISTINGS_CTE = """
    listings AS (
        SELECT feed_id, run_ts, title, min(rank_num) AS rank_num
        FROM topic_history WHERE title IS NOT NULL GROUP BY ALL)"""
