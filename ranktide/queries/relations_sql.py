"""DuckDB reference SQL for the ``relations`` queries. Uses all-pairs self-joins, so it only suits small tables."""

from ranktide.queries import shared_sql as sql

_ITERATIONS = 20

_TITLE_PAIRS = f"""{sql.LISTINGS_CTE},
    titles AS (SELECT title, count(*) AS runs FROM listings GROUP BY ALL),
    met AS (
        SELECT a.title, b.title AS related_title, count(*) AS together
        FROM listings a JOIN listings b USING (feed_id, run_ts)
        WHERE a.title <> b.title GROUP BY ALL HAVING together >= 6),
    pairs AS (
        SELECT met.*, together / (a.runs + b.runs - together) AS similarity
        FROM met JOIN titles a ON a.title = met.title JOIN titles b ON b.title = related_title)"""

_DEBUTS = """
    debuts AS (
        SELECT feed_id, title, min(run_ts) AS debut, min(min(run_ts)) OVER (PARTITION BY title) AS earliest,
               count(*) OVER (PARTITION BY title) AS feeds
        FROM topic_history WHERE title IS NOT NULL GROUP BY feed_id, title)"""


def _build_iteration_ctes(template: str) -> str:
    """Build one CTE per iteration, starting at ``step_1``. ``{last}`` in ``template`` refers to the previous CTE."""
    ctes = (
        f"step_{n + 1} AS MATERIALIZED ({template.format(last=f'step_{n}')})"
        for n in range(_ITERATIONS)
    )
    return ",\n".join(ctes)


RELATED_TITLES = f"""
WITH {_TITLE_PAIRS}
SELECT title,
       CAST(row_number() OVER (PARTITION BY title ORDER BY similarity DESC, together DESC, related_title) AS INTEGER)
           AS position,
       related_title, together, similarity
FROM pairs QUALIFY position <= 5"""

STORY_GROUPS = f"""
WITH RECURSIVE {_TITLE_PAIRS},
    reached(title, other) AS (
        SELECT title, title FROM titles
        UNION
        SELECT reached.title, related_title FROM reached JOIN pairs ON pairs.title = other WHERE similarity >= 0.5)
SELECT title, min(other) AS story, count(*) AS story_size FROM reached GROUP BY ALL"""

_STRENGTH_STEP = """
    SELECT own.title, own.contests, own.wins,
           (own.wins + 1) / (2 / (own.strength + 1) + sum(duels.contests / (own.strength + other.strength))) AS strength
    FROM duels JOIN {last} own ON own.title = duels.title JOIN {last} other ON other.title = duels.rival
    GROUP BY own.title, own.contests, own.wins, own.strength"""

TITLE_STRENGTH = f"""
WITH {sql.LISTINGS_CTE},
    duels AS MATERIALIZED (
        SELECT a.title, b.title AS rival, count(*) AS contests, count(*) FILTER (a.rank_num < b.rank_num) AS wins
        FROM listings a JOIN listings b USING (feed_id, run_ts) WHERE a.rank_num <> b.rank_num GROUP BY ALL),
    step_0 AS (
        SELECT title, CAST(sum(contests) AS BIGINT) AS contests, CAST(sum(wins) AS BIGINT) AS wins,
               CAST(1 AS DOUBLE) AS strength
        FROM duels GROUP BY title),
    {_build_iteration_ctes(_STRENGTH_STEP)}
SELECT * FROM step_{_ITERATIONS}"""

FEED_LEAD_LAG = f"""
WITH {_DEBUTS}
SELECT feed_id, count(*) AS shared_titles, count(*) FILTER (behind = 0) AS led,
       list(behind ORDER BY behind)[(count(*) + 1) // 2] AS median_lag, avg(behind) AS mean_lag
FROM (SELECT feed_id, date_sub('second', earliest, debut) AS behind FROM debuts WHERE feeds > 1) GROUP BY ALL"""

MIRROR_FEEDS = f"""
WITH {_DEBUTS},
    vocabularies AS (SELECT feed_id, title, count(*) OVER (PARTITION BY feed_id) AS size FROM debuts)
SELECT a.feed_id AS feed_a, b.feed_id AS feed_b, count(*) AS shared_titles,
       a.size + b.size - shared_titles AS all_titles, shared_titles / all_titles AS similarity
FROM vocabularies a JOIN vocabularies b USING (title) WHERE a.feed_id < b.feed_id
GROUP BY a.feed_id, b.feed_id, a.size, b.size HAVING similarity >= 0.5"""

_INFLUENCE_STEP = """
    SELECT feed_id, (0.15 + 0.85 * (
               SELECT coalesce(sum(influence), 0) FROM {last} WHERE feed_id NOT IN (SELECT follower FROM shares)
           )) / (SELECT count(*) FROM nodes) + 0.85 * coalesce(received, 0) AS influence
    FROM nodes LEFT JOIN (
        SELECT leader, sum(influence * share) AS received FROM shares JOIN {last} ON feed_id = follower GROUP BY ALL
    ) ON leader = feed_id"""

FEED_INFLUENCE = f"""
WITH {_DEBUTS},
    originators AS (
        SELECT title, min(feed_id) AS leader FROM debuts WHERE debut = earliest GROUP BY ALL HAVING count(*) = 1),
    shares AS MATERIALIZED (
        SELECT feed_id AS follower, leader, count(*) / sum(count(*)) OVER (PARTITION BY feed_id) AS share
        FROM debuts JOIN originators USING (title) WHERE feed_id <> leader GROUP BY feed_id, leader),
    nodes AS MATERIALIZED (SELECT DISTINCT feed_id FROM topic_history),
    step_0 AS (SELECT feed_id, 1 / count(*) OVER () AS influence FROM nodes),
    {_build_iteration_ctes(_INFLUENCE_STEP)}
SELECT feed_id, (SELECT count(*) FROM shares WHERE leader = feed_id) AS followers, influence
FROM step_{_ITERATIONS}"""
