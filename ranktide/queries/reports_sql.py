"""DuckDB reference SQL for the ``reports`` queries."""

from ranktide.queries import shared_sql as sql

_COMPARED_CTE = f"""{sql.REPORTS_CTE},
    compared AS (
        SELECT *, lag(run_ts) OVER runs AS previous_run_ts, titles IS DISTINCT FROM lag(titles) OVER runs AS changed
        FROM reports WINDOW runs AS (PARTITION BY feed_id, layout ORDER BY run_ts))"""

_REPORT_LINES_CTE = f"""{sql.REPORTS_CTE},
    report_lines AS (
        SELECT feed_id, layout, run_ts, CAST(position AS INTEGER) AS position,
               nullif({sql.csv_field("line", 0)}, '') AS title,
               CASE WHEN layout = 'current' THEN TRY_CAST({sql.csv_field("line", 1)} AS DOUBLE) END AS appearance_pct,
               CASE WHEN layout = 'legacy' THEN {sql.try_cast_integer(sql.csv_field("line", 1), "BIGINT")} END AS count_title,
               TRY_CAST({sql.csv_field("line", 2)} AS DOUBLE) AS avg_rank
        FROM (SELECT feed_id, layout, run_ts, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
              FROM reports))"""

PUBLISH_DIGESTS = f"""
WITH {sql.REPORTS_CTE}
SELECT feed_id, run_ts, 'recent_topics' AS topic, {sql.digest("titles")} AS text,
       {sql.output_path("run_ts")} AS output_path
FROM reports WHERE layout = 'current'"""

PUBLISH_WRITTEN_REPORTS = f"""
WITH boards AS ({sql.boards(sql.ALL_RUNS, "topic_history")})
SELECT feed_id, run_ts, 'recent_topics' AS topic, {sql.digest("titles")} AS text,
       {sql.output_path("run_ts")} AS output_path
FROM (SELECT feed_id, run_ts, list(title ORDER BY position) AS titles FROM boards GROUP BY ALL)"""

SEND_CHANGED_DIGEST = f"""
WITH {_COMPARED_CTE}
SELECT feed_id, run_ts, previous_run_ts, changed AS sent, {sql.two_hour_digest("titles")} AS text
FROM compared WHERE layout = 'legacy' QUALIFY run_ts = max(run_ts) OVER (PARTITION BY feed_id)"""

DIGEST_CHANGED = f"""
WITH {_COMPARED_CTE}
SELECT feed_id, run_ts, previous_run_ts, {sql.digest("titles")} AS text
FROM compared WHERE layout = 'current' AND changed"""

RESULT_HISTORY_SCAN = f"WITH {_REPORT_LINES_CTE} SELECT * FROM report_lines"

NTH_LATEST_RUN = f"""
WITH {_REPORT_LINES_CTE},
    second_newest AS (
        SELECT feed_id, layout, run_ts FROM reports WHERE layout = 'current'
        QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY run_ts DESC) = 2)
SELECT feed_id, run_ts, position, title, appearance_pct, avg_rank
FROM report_lines JOIN second_newest USING (feed_id, layout, run_ts)"""
