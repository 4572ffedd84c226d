"""DuckDB SQL equivalents of some corpus queries. The others rely on training, estimation or approximate search."""

from ranktide.llm.queries import URL_RULES


def _lower_ascii(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


_TEXT = "coalesce(text, '')"
_LOWERED_WORDS = (
    rf"regexp_extract_all({_lower_ascii(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_LOWERED_WORDS} AS words FROM documents),
    items AS (SELECT CAST(item_id AS VARCHAR) AS item, {_LOWERED_WORDS} AS words, least(len(words), 13) AS size
              FROM benchmark),
    wanted AS (
        SELECT item, size, unnest([array_to_string(words[i:i + size - 1], ' ')
                                   FOR i IN range(1, len(words) - size + 2)]) AS wording
        FROM items WHERE size > 0),
    places AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS wording
        FROM docs, (SELECT DISTINCT size FROM wanted)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
        FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS word FROM places JOIN wanted USING (wording))
        GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

REPEATED_PASSAGES = rf"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (
        SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
               unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS wording
        FROM docs),
    repeats AS (SELECT * FROM places QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, start) > 1),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
        ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats) USING (doc_id, place)
        GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed, sha256({_TEXT}) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

URL_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parts AS (
        SELECT page_id, {_lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
