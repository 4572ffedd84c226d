"""DuckDB reference SQL for the ``messages`` queries."""

from ranktide.queries import shared_sql as sql

ROUTE_MESSAGES = f"""
WITH {sql.DECODED_CTE}
SELECT topic, partition_id, msg_offset,
       CASE WHEN reason IS NOT NULL THEN 'reject' WHEN topic = 'kakao_alarm' THEN 'legacy'
            WHEN output_path IS NULL THEN 'alert' ELSE 'digest' END AS route,
       reason, text, output_path
FROM decoded"""

BOARDS_FROM_MESSAGES = f"""
WITH {sql.DECODED_CTE},
    digests AS (SELECT *, {sql.extract_run_ts("output_path", "/", "$")} AS run_ts FROM valid WHERE feed_id IS NOT NULL),
    numbered AS (
        SELECT feed_id, run_ts,
               list_filter(split(text, chr(10))[3:], lambda line: regexp_matches(line, '^ *[0-9]+[.]  ')) AS lines
        FROM digests WHERE run_ts IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY feed_id, run_ts ORDER BY appended_at DESC, partition_id DESC, msg_offset DESC) = 1)
SELECT feed_id, run_ts, CAST(position AS INTEGER) AS position,
       nullif(regexp_replace(line, '^ *[0-9]+[.]  ', ''), '') AS title
FROM (SELECT feed_id, run_ts, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM numbered)"""

CONSUMER_LAG = f"""
WITH {sql.LATEST_COMMITS_CTE}
SELECT group_name, topic, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS pending,
       min(appended_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_pending_at
FROM (SELECT DISTINCT group_name, topic FROM consumer_commits)
JOIN message_log USING (topic)
LEFT JOIN latest_commits USING (group_name, topic, partition_id)
GROUP BY ALL"""

ALERT_OUTAGES = f"""
WITH {sql.DECODED_CTE},
    sequenced AS (
        SELECT feed_id, appended_at, output_path IS NULL AS is_alert,
               count(output_path) OVER (PARTITION BY feed_id ORDER BY appended_at, partition_id, msg_offset) AS digests
        FROM valid WHERE feed_id IS NOT NULL),
    outages AS (
        SELECT feed_id, digests, count(*) AS alerts, min(appended_at) AS first_alert_at,
               max(appended_at) AS last_alert_at
        FROM sequenced WHERE is_alert GROUP BY ALL)
SELECT o.feed_id, CAST(row_number() OVER (PARTITION BY o.feed_id ORDER BY o.digests) AS INTEGER) AS outage_no,
       alerts, first_alert_at, last_alert_at, s.appended_at AS recovered_at
FROM outages o
LEFT JOIN (FROM sequenced WHERE NOT is_alert) s ON s.feed_id = o.feed_id AND s.digests = o.digests + 1"""
