"""DuckDB SQL equivalents of the ``trends`` queries. Word and spelling queries are omitted, as DuckDB lacks NFKC."""

from ranktide.queries import shared_sql as sql


def _position(
    partition_by: str, order_by: str = "listings DESC, avg_rank NULLS LAST, title"
) -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS position"


DAILY_TRENDS = f"""
WITH {sql.LISTINGS_CTE},
    days AS (SELECT feed_id, {sql.LOCAL_DAY} AS local_day, count(*) AS runs FROM {sql.ALL_RUNS} GROUP BY ALL),
    titles AS (
        SELECT feed_id, {sql.LOCAL_DAY} AS local_day, title, count(*) AS listings, avg(rank_num) AS avg_rank
        FROM listings GROUP BY ALL)
SELECT feed_id, local_day, {_position("feed_id, local_day")}, title, listings,
       100 * listings / runs AS appearance_pct, avg_rank
FROM titles JOIN days USING (feed_id, local_day) QUALIFY position <= 10"""

CROSS_FEED_TRENDS = f"""
WITH {sql.LISTINGS_CTE},
    hours AS (SELECT {sql.HOUR_START} AS hour_start, count(*) AS runs FROM {sql.ALL_RUNS} GROUP BY ALL),
    titles AS (
        SELECT {sql.HOUR_START} AS hour_start, title, count(*) AS listings, count(DISTINCT feed_id) AS feed_count,
               avg(rank_num) AS avg_rank
        FROM listings GROUP BY ALL)
SELECT hour_start, {_position("hour_start")}, title, listings, feed_count,
       100 * listings / runs AS appearance_pct, avg_rank
FROM titles JOIN hours USING (hour_start) QUALIFY position <= 10"""

SEGMENT_TRENDS = f"""
WITH {sql.LISTINGS_CTE},
    levels AS (
        SELECT *, unnest(['both', 'area', 'category', 'all']) AS level FROM listings LEFT JOIN feeds USING (feed_id)),
    titles AS (
        SELECT {sql.LOCAL_DAY} AS local_day, level,
               CASE WHEN level IN ('both', 'area') THEN coalesce(area, 'unknown') ELSE '*' END AS area,
               CASE WHEN level IN ('both', 'category') THEN coalesce(category, 'unknown') ELSE '*' END AS category,
               title, count(*) AS listings, count(DISTINCT feed_id) AS feed_count, avg(rank_num) AS avg_rank
        FROM levels GROUP BY ALL)
SELECT local_day, level, area, category, {_position("local_day, level, area, category")}, title, listings,
       feed_count, avg_rank
FROM titles QUALIFY position <= 10"""

RISING_TITLES = f"""
WITH {sql.LISTINGS_CTE},
    hourly AS (SELECT {sql.HOUR_START} AS hour_start, title, count(*) AS listings FROM listings GROUP BY ALL),
    earlier AS (SELECT hour_start + INTERVAL 1 HOUR AS hour_start, title, listings AS before FROM hourly),
    gains AS (
        SELECT hour_start, title, listings, coalesce(before, 0) AS previous_listings,
               listings - previous_listings AS gain
        FROM hourly LEFT JOIN earlier USING (hour_start, title))
SELECT hour_start, {_position("hour_start", "gain DESC, previous_listings, title")}, title, listings,
       previous_listings, gain
FROM gains WHERE gain > 0 AND hour_start IN (SELECT hour_start FROM earlier) QUALIFY position <= 10"""

DECAYED_TRENDS = f"""
WITH ranked AS (
        SELECT feed_id, run_ts, title, min(rank_num) AS rank_num, max(run_ts) OVER (PARTITION BY feed_id) AS as_of
        FROM topic_history WHERE title IS NOT NULL AND rank_num BETWEEN 1 AND 10 GROUP BY feed_id, run_ts, title),
    scores AS (
        SELECT feed_id, as_of, title, sum((11 - rank_num) * pow(0.5, epoch(as_of - run_ts) / 3600)) AS score
        FROM ranked GROUP BY ALL)
SELECT feed_id, as_of, {_position("feed_id", "round(score, 6) DESC, title")}, title, score
FROM scores QUALIFY position <= 10"""

RANK_MOVEMENTS = f"""
WITH {sql.LISTINGS_CTE},
    ranked AS (SELECT * FROM listings WHERE rank_num IS NOT NULL),
    comparisons AS (
        SELECT *, lag(run_ts) OVER (PARTITION BY feed_id ORDER BY run_ts) AS previous_run_ts
        FROM (SELECT DISTINCT feed_id, run_ts FROM ranked) QUALIFY previous_run_ts IS NOT NULL),
    later AS (SELECT * FROM comparisons JOIN ranked USING (feed_id, run_ts)),
    earlier AS (
        SELECT c.*, title, rank_num AS previous_rank
        FROM comparisons c JOIN ranked r ON r.feed_id = c.feed_id AND r.run_ts = c.previous_run_ts)
SELECT feed_id, run_ts, title, previous_run_ts, rank_num, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'new' WHEN rank_num IS NULL THEN 'out'
            WHEN rank_num < previous_rank THEN 'up' WHEN rank_num > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM later FULL JOIN earlier USING (feed_id, run_ts, previous_run_ts, title)"""

LIST_TURNOVER = f"""
SELECT feed_id, {sql.LOCAL_DAY} AS local_day, count(DISTINCT run_ts) AS comparisons,
       count(DISTINCT run_ts) - count(DISTINCT run_ts) FILTER (movement <> 'same') AS unchanged,
       count(*) FILTER (movement = 'new') AS entered, count(*) FILTER (movement = 'out') AS dropped,
       avg(abs(CAST(rank_num AS BIGINT) - previous_rank)) AS mean_shift
FROM ({RANK_MOVEMENTS}) GROUP BY ALL"""

TITLE_STAYS = f"""
WITH {sql.LISTINGS_CTE},
    marked AS (
        SELECT *, coalesce(run_ts > lag(run_ts) OVER timeline + INTERVAL 20 MINUTE, true) AS begins
        FROM listings WINDOW timeline AS (PARTITION BY feed_id, title ORDER BY run_ts)),
    numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY feed_id, title ORDER BY run_ts) AS stay FROM marked)
SELECT feed_id, title, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS listings,
       min(rank_num) AS best_rank,
       first(run_ts ORDER BY rank_num, run_ts) FILTER (rank_num IS NOT NULL) AS peak_run_ts
FROM numbered GROUP BY feed_id, title, stay"""

TITLE_LIFECYCLE = f"""
WITH {sql.LISTINGS_CTE},
    hourly AS (
        SELECT title, {sql.HOUR_START} AS peak_hour, count(DISTINCT feed_id) AS peak_feeds FROM listings GROUP BY ALL),
    peaks AS (FROM hourly QUALIFY row_number() OVER (PARTITION BY title ORDER BY peak_feeds DESC, peak_hour) = 1)
SELECT title, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(*) AS listings,
       count(DISTINCT feed_id) AS feed_count, count(*) FILTER (rank_num = 1) AS first_places,
       avg(rank_num) AS avg_rank, peak_hour, peak_feeds
FROM listings JOIN peaks USING (title) GROUP BY ALL"""
