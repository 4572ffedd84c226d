"""DuckDB reference SQL for the ``boards`` queries."""

from ranktide.queries import shared_sql as sql
from ranktide.queries.boards import DEFAULT_AS_OF

FEEDS_AS_OF = f"(SELECT DISTINCT feed_id, TIMESTAMP '{DEFAULT_AS_OF}' AS run_ts FROM topic_history)"

RECENT_TRENDS = sql.boards(FEEDS_AS_OF, "topic_history")

RECENT_TRENDS_ALL_RUNS = sql.boards(sql.ALL_RUNS, "topic_history")

RECENT_TRENDS_RERUN = f"""
WITH hours AS (SELECT DISTINCT feed_id, {sql.HOUR_START} AS hour_start FROM topic_history),
    partitions AS (
        SELECT *, unnest([{sql.hour_key("hour_start")}, {sql.hour_key("hour_start - INTERVAL 1 HOUR")}]) AS hour_key
        FROM hours),
    seen AS (SELECT * FROM partitions JOIN topic_history USING (feed_id, hour_key))
{sql.top_ten(sql.latest_sixty_rows("seen", "feed_id, hour_start"), "feed_id, hour_start")}"""

TWO_HOUR_TRENDS = """
SELECT feed_id, title, count(title) AS count_title, avg(rank_num) AS avg_rank
FROM (SELECT * FROM topic_history QUALIFY dense_rank() OVER (PARTITION BY feed_id ORDER BY hour_key DESC) <= 2)
GROUP BY ALL"""

SLIDING_TRENDS = sql.rank_titles(
    sql.explode_sliding_windows("topic_history"), "feed_id, window_end"
)

REVISE_LATE_BOARDS = f"""
WITH runs AS (SELECT feed_id, run_ts, min(loaded_at) AS first_load FROM topic_history GROUP BY ALL),
    published AS ({sql.boards("runs", "topic_history", "h.loaded_at <= r.first_load")}),
    final AS ({sql.boards("runs", "topic_history")})
SELECT feed_id, run_ts, position,
       CASE WHEN p.appearance_pct IS NULL THEN 'insert' WHEN f.appearance_pct IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       p.title AS old_title, p.appearance_pct AS old_appearance_pct, p.avg_rank AS old_avg_rank,
       f.title AS new_title, f.appearance_pct AS new_appearance_pct, f.avg_rank AS new_avg_rank
FROM published p FULL JOIN final f USING (feed_id, run_ts, position)
WHERE p.title IS DISTINCT FROM f.title OR p.appearance_pct IS DISTINCT FROM f.appearance_pct
   OR p.avg_rank IS DISTINCT FROM f.avg_rank"""
