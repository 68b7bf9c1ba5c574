"""Reference SQL for the collection and word-list steps, written for DuckDB over the
landed tables registered as views under their own names.

Each constant states in plain SQL what the matching function of
``media_pulse.plans.collection`` returns; the tests run both and compare.  The SQL
favours clarity over speed (range joins, correlated maxima).
"""

from __future__ import annotations

from media_pulse.functions.stopwords import (
    ARTICLE_STOPWORDS,
    BASE_STOPWORDS,
    POST_STOPWORDS,
)


def _sql_list(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _lower(x: str) -> str:
    return f"translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _words(x: str) -> str:
    return f"regexp_extract_all({_lower(x)}, '[a-z0-9_]+')"


POST_STOP_SQL = _sql_list(POST_STOPWORDS)
ARTICLE_STOP_SQL = _sql_list(ARTICLE_STOPWORDS)
BASE_STOP_SQL = _sql_list(BASE_STOPWORDS)

# Registered searches: term words and validity.
REGISTERED_SEARCHES_CTE = f"""
registered AS (
  SELECT search_id, term, run_date, {_words('term')} AS term_words,
         count(*) OVER (PARTITION BY search_id) = 1 AS unique_id
  FROM searches
),
valid AS (
  SELECT search_id, term, run_date, term_words FROM registered
  WHERE len(term_words) > 0 AND unique_id
)"""

REGISTERED_SEARCHES_SQL = f"""
WITH {REGISTERED_SEARCHES_CTE}
SELECT search_id, term, run_date, term_words, len(term_words) > 0 AND unique_id AS valid
FROM registered
"""

SEARCH_DAYS_SQL = f"""
WITH {REGISTERED_SEARCHES_CTE}
SELECT search_id, CAST(d AS DATE) AS day
FROM valid, LATERAL unnest(generate_series(run_date - 7, run_date - 1, INTERVAL 1 DAY)) AS t(d)
"""

# Selected, capped and cleaned posts.
COLLECTED_POSTS_CTE = f"""{REGISTERED_SEARCHES_CTE},
current_posts AS (
  SELECT DISTINCT p.* FROM posts p
  JOIN (SELECT post_id, max(ingested_at) AS latest FROM posts GROUP BY post_id) l
    ON p.post_id = l.post_id AND p.ingested_at = l.latest
),
selected AS (
  SELECT v.search_id, c.post_id, CAST(c.created_at AS DATE) AS day, c.favorites, c.retweets, c.text
  FROM valid v JOIN current_posts c
    ON CAST(c.created_at AS DATE) BETWEEN v.run_date - 7 AND v.run_date - 1
  WHERE c.lang = 'en' AND NOT c.is_retweet AND NOT c.has_link
    AND list_has_all({_words('c.text')}, v.term_words)
),
capped AS (
  SELECT search_id, post_id, day, favorites, retweets, text FROM (
    SELECT *, row_number() OVER (PARTITION BY search_id, day ORDER BY post_id DESC) AS rn
    FROM selected) WHERE rn <= 2000
),
collected AS (
  SELECT search_id, post_id, day, favorites, retweets,
         replace(replace(text, chr(13), ' '), chr(10), ' ') AS text
  FROM capped
)"""

SELECTED_POSTS_SQL = f"WITH {COLLECTED_POSTS_CTE}\nSELECT * FROM selected"
CAPPED_POSTS_SQL = f"WITH {COLLECTED_POSTS_CTE}\nSELECT * FROM capped"
COLLECTED_POSTS_SQL = f"WITH {COLLECTED_POSTS_CTE}\nSELECT * FROM collected"

def _post_word_ctes(source: str) -> str:
    return f"""post_word_lists AS (
  SELECT search_id, post_id,
         list_filter(regexp_extract_all({_lower('text')}, '@?[a-z0-9_]+'),
                     lambda w: NOT starts_with(w, '@')) AS ws
  FROM {source}
),
post_words AS (
  SELECT search_id, post_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos, unnest(ws) AS word
  FROM post_word_lists
),
kept_post_words AS (
  SELECT w.* FROM post_words w JOIN valid v ON v.search_id = w.search_id
  WHERE length(w.word) >= 4 AND w.word NOT IN ({POST_STOP_SQL})
    AND NOT list_contains(v.term_words, w.word)
),
post_word_counts AS (
  SELECT search_id, word, count(*) AS n FROM kept_post_words GROUP BY search_id, word
)"""


POST_WORDS_CTE = f"""{COLLECTED_POSTS_CTE},
{_post_word_ctes('collected')}"""

POST_WORDS_SQL = f"WITH {POST_WORDS_CTE}\nSELECT * FROM post_words"
FILTERED_POST_WORDS_SQL = f"WITH {POST_WORDS_CTE}\nSELECT * FROM kept_post_words"
POST_WORD_COUNTS_SQL = f"WITH {POST_WORDS_CTE}\nSELECT * FROM post_word_counts"
POST_WORD_WEIGHTS_SQL = f"""WITH {POST_WORDS_CTE}
SELECT search_id, word, n, 100.0 * n / max(n) OVER (PARTITION BY search_id) AS weight
FROM post_word_counts"""


def _top_words(counts: str) -> str:
    return f"""
SELECT search_id, CAST(rank AS INTEGER) AS rank, word, n,
       100.0 * n / max(n) OVER (PARTITION BY search_id) AS weight
FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY n DESC, word) AS rank
      FROM {counts}) WHERE rank <= 10"""


TOP_POST_WORDS_SQL = f"WITH {POST_WORDS_CTE}\n{_top_words('post_word_counts')}"

# Selected, capped and cleaned articles.
COLLECTED_ARTICLES_CTE = f"""{REGISTERED_SEARCHES_CTE},
distinct_articles AS (SELECT DISTINCT * FROM articles),
matched_articles AS (
  SELECT v.search_id, a.article_id, CAST(a.published_at AS DATE) AS day, a.provider_rank,
         a.source_name AS source, a.title, a.content
  FROM valid v JOIN distinct_articles a
    ON CAST(a.published_at AS DATE) BETWEEN v.run_date - 7 AND v.run_date - 1
  WHERE a.lang = 'en'
    AND list_has_all(list_concat(coalesce({_words('a.title')}, []), coalesce({_words('a.content')}, [])),
                     v.term_words)
),
selected_articles AS (
  SELECT search_id, article_id, day,
         count(*) OVER (PARTITION BY search_id, day) AS day_total,
         provider_rank, source, title, content
  FROM matched_articles
),
capped_articles AS (
  SELECT search_id, article_id, day, day_total, provider_rank, source, title, content FROM (
    SELECT *, row_number() OVER (PARTITION BY search_id, day ORDER BY provider_rank, article_id) AS rn
    FROM selected_articles) WHERE rn <= 1000
),
cleaned_articles AS (
  SELECT search_id, article_id, day, day_total, provider_rank, source,
         replace(replace(title, chr(13), ' '), chr(10), ' ') AS title,
         replace(replace(content, chr(13), ' '), chr(10), ' ') AS content
  FROM capped_articles
  WHERE length(title) > 0 AND length(source) > 0 AND length(content) > 0
)"""

SELECTED_ARTICLES_SQL = f"WITH {COLLECTED_ARTICLES_CTE}\nSELECT * FROM selected_articles"
CAPPED_ARTICLES_SQL = f"WITH {COLLECTED_ARTICLES_CTE}\nSELECT * FROM capped_articles"
CLEANED_ARTICLES_SQL = f"WITH {COLLECTED_ARTICLES_CTE}\nSELECT * FROM cleaned_articles"

ARTICLE_WORDS_CTE = f"""{COLLECTED_ARTICLES_CTE},
article_fields AS (
  SELECT search_id, article_id, 'title' AS field, {_words('title')} AS ws FROM cleaned_articles
  UNION ALL
  SELECT search_id, article_id, 'content' AS field, {_words('content')} AS ws FROM cleaned_articles
),
article_words AS (
  SELECT search_id, article_id, field, CAST(generate_subscripts(ws, 1) AS INTEGER) AS pos,
         unnest(ws) AS word
  FROM article_fields
),
kept_article_words AS (
  SELECT w.* FROM article_words w JOIN valid v ON v.search_id = w.search_id
  WHERE length(w.word) >= 3 AND w.word NOT IN ({ARTICLE_STOP_SQL})
    AND NOT list_contains(v.term_words, w.word)
)"""

ARTICLE_WORDS_SQL = f"WITH {ARTICLE_WORDS_CTE}\nSELECT * FROM article_words"
FILTERED_ARTICLE_WORDS_SQL = f"WITH {ARTICLE_WORDS_CTE}\nSELECT * FROM kept_article_words"
TOP_TITLE_WORDS_SQL = f"""WITH {ARTICLE_WORDS_CTE},
title_counts AS (SELECT search_id, word, count(*) AS n FROM kept_article_words
                 WHERE field = 'title' GROUP BY search_id, word)
{_top_words('title_counts')}"""
TOP_CONTENT_WORDS_SQL = f"""WITH {ARTICLE_WORDS_CTE},
content_counts AS (SELECT search_id, word, count(*) AS n FROM kept_article_words
                   WHERE field = 'content' GROUP BY search_id, word)
{_top_words('content_counts')}"""

COLLECT_SEARCH_POSTS_SQL = f"""WITH {COLLECTED_POSTS_CTE}
SELECT c.search_id, replace(v.term, ' ', '%20') AS term, c.post_id, c.favorites, c.retweets,
       strftime(c.day, '%Y-%-m-%-d') AS day, c.text
FROM collected c JOIN valid v ON v.search_id = c.search_id"""

COLLECT_SEARCH_ARTICLES_SQL = f"""WITH {COLLECTED_ARTICLES_CTE}
SELECT c.search_id, c.article_id, v.term, c.title, strftime(c.day, '%Y-%-m-%d') AS day,
       c.day_total AS total_results, c.source, c.content
FROM cleaned_articles c JOIN valid v ON v.search_id = c.search_id"""

ARTICLE_VOLUME_DAILY_SQL = f"""WITH {COLLECTED_ARTICLES_CTE}
SELECT search_id, day, max(day_total) AS results FROM cleaned_articles GROUP BY search_id, day"""

# Staged post lines: first failing check, then casts of the valid ones.
_DAY_OK = ("coalesce(regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), false) "
           "AND try_strptime(day, '%Y-%m-%d') IS NOT NULL")


def _digits(col: str, n: int) -> str:
    return f"coalesce(regexp_full_match({col}, '[0-9]{{1,{n}}}'), false)"


def _unquote(col: str) -> str:
    return (f"CASE WHEN length({col}) >= 2 AND starts_with({col}, '\"') AND ends_with({col}, '\"') "
            f"THEN replace(substr({col}, 2, length({col}) - 2), '\"\"', '\"') ELSE {col} END")


CHECKED_POST_LINES_CTE = f"""checked_posts AS (
  SELECT *, CASE
      WHEN text IS NULL THEN 'missing_text'
      WHEN NOT {_digits('post_id', 19)}
           OR (length(post_id) = 19 AND post_id > '9223372036854775807') THEN 'bad_post_id'
      WHEN NOT {_digits('favorites', 18)} THEN 'bad_favorites'
      WHEN NOT {_digits('retweets', 18)} THEN 'bad_retweets'
      WHEN NOT ({_DAY_OK}) THEN 'bad_day'
    END AS reason
  FROM staged_posts
),
parsed_posts AS (
  SELECT search_id, line_no, replace(term, '%20', ' ') AS term,
         TRY_CAST(post_id AS BIGINT) AS post_id, TRY_CAST(favorites AS BIGINT) AS favorites,
         TRY_CAST(retweets AS BIGINT) AS retweets,
         CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day, {_unquote('text')} AS text
  FROM checked_posts WHERE reason IS NULL
)"""

PARSE_STAGED_POSTS_SQL = f"WITH {CHECKED_POST_LINES_CTE}\nSELECT * FROM parsed_posts"
QUARANTINE_STAGED_POSTS_SQL = f"""WITH {CHECKED_POST_LINES_CTE}
SELECT search_id, line_no, reason, post_id AS raw_post_id FROM checked_posts
WHERE reason IS NOT NULL"""

TOP_STAGED_POST_WORDS_SQL = f"""WITH {CHECKED_POST_LINES_CTE},
first_lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY search_id, post_id ORDER BY line_no) AS rn
                 FROM parsed_posts) WHERE rn = 1
),
line_words AS (
  SELECT search_id, {_words('term')} AS term_words,
         unnest(list_filter(regexp_extract_all({_lower('text')}, '@?[a-z0-9_]+'),
                            lambda w: NOT starts_with(w, '@'))) AS word
  FROM first_lines
),
counts AS (
  SELECT search_id, word, count(*) AS n FROM line_words
  WHERE length(word) >= 4 AND word NOT IN ({POST_STOP_SQL}) AND NOT list_contains(term_words, word)
  GROUP BY search_id, word
)
{_top_words('counts')}"""

CHECKED_ARTICLE_LINES_CTE = f"""checked_articles AS (
  SELECT *, CASE
      WHEN coalesce(length(title), 0) = 0 THEN 'missing_title'
      WHEN coalesce(length(source), 0) = 0 THEN 'missing_source'
      WHEN coalesce(length(content), 0) = 0 THEN 'missing_content'
      WHEN NOT {_digits('total_results', 18)} THEN 'bad_total_results'
      WHEN NOT ({_DAY_OK}) THEN 'bad_day'
    END AS reason
  FROM staged_articles
),
parsed_articles AS (
  SELECT search_id, line_no, term, {_unquote('title')} AS title,
         CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS day,
         TRY_CAST(total_results AS BIGINT) AS total_results, source,
         {_unquote('content')} AS content
  FROM checked_articles WHERE reason IS NULL
)"""

PARSE_STAGED_ARTICLES_SQL = f"WITH {CHECKED_ARTICLE_LINES_CTE}\nSELECT * FROM parsed_articles"
QUARANTINE_STAGED_ARTICLES_SQL = f"""WITH {CHECKED_ARTICLE_LINES_CTE}
SELECT search_id, line_no, reason FROM checked_articles WHERE reason IS NOT NULL"""
STAGED_ARTICLE_VOLUME_SQL = f"""WITH {CHECKED_ARTICLE_LINES_CTE}
SELECT search_id, day, max(total_results) AS results FROM parsed_articles GROUP BY search_id, day"""

# Labelled corpus.
PARSE_SENTIMENT_CORPUS_SQL = """
SELECT label, id, text FROM sentiment_corpus WHERE label IN (0, 4) AND text IS NOT NULL"""

CLEAN_TRAINING_TEXT_SQL = f"""
WITH parsed AS (SELECT DISTINCT label, id, text FROM sentiment_corpus
                WHERE label IN (0, 4) AND text IS NOT NULL),
cleaned AS (
  SELECT id, label, text,
         array_to_string(list_filter({_words('text')},
                                     lambda w: length(w) >= 3 AND w NOT IN ({BASE_STOP_SQL})), ' ')
           AS clean_text
  FROM parsed
)
SELECT * FROM cleaned WHERE clean_text <> ''"""

# Trends.
TOP_RELATED_QUERIES_SQL = """
SELECT search_id, CAST(rank AS INTEGER) AS rank, query, CAST(trunc(weight) AS INTEGER) AS weight
FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY provider_rank) AS rank
      FROM (SELECT DISTINCT search_id, provider_rank, query, weight FROM related_queries))
WHERE rank <= 10"""

INTEREST_OVER_TIME_SQL = """
SELECT p.search_id, CAST(p.ts AS DATE) AS day, CAST(trunc(p.weight) AS INTEGER) AS weight
FROM (SELECT DISTINCT search_id, ts, weight FROM interest_points) p
JOIN searches s ON s.search_id = p.search_id
WHERE CAST(p.ts AS DATE) BETWEEN s.run_date - 7 AND s.run_date"""

# Final results of the streams equal their batch definitions.
CURRENT_POSTS_SQL = """
SELECT DISTINCT p.* FROM posts p
JOIN (SELECT post_id, max(ingested_at) AS latest FROM posts GROUP BY post_id) l
  ON p.post_id = l.post_id AND p.ingested_at = l.latest"""

POST_ENGAGEMENT_SQL = """
WITH latest AS (
  SELECT DISTINCT p.post_id, p.created_at, p.favorites, p.retweets FROM posts p
  JOIN (SELECT post_id, max(ingested_at) AS m FROM posts GROUP BY post_id) l
    ON p.post_id = l.post_id AND p.ingested_at = l.m
)
SELECT l.post_id, l.created_at, l.favorites, l.retweets, h.first_ingested_at,
       h.last_ingested_at, h.n_versions
FROM latest l JOIN (
  SELECT post_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
         count(DISTINCT ingested_at) AS n_versions
  FROM posts GROUP BY post_id) h ON h.post_id = l.post_id"""

STREAM_POST_WORD_COUNTS_SQL = f"""WITH {COLLECTED_POSTS_CTE},
{_post_word_ctes('selected')}
SELECT * FROM post_word_counts"""

STREAM_ARTICLE_VOLUME_SQL = f"""WITH {COLLECTED_ARTICLES_CTE}
SELECT search_id, day, count(*) AS n_articles FROM selected_articles GROUP BY search_id, day"""


def _staged_article_words_sql(field: str) -> str:
    return f"""WITH {CHECKED_ARTICLE_LINES_CTE},
distinct_lines AS (
  SELECT DISTINCT search_id, term, title, day, total_results, source, content
  FROM parsed_articles
),
line_words AS (
  SELECT search_id, {_words('term')} AS term_words, unnest({_words(field)}) AS word
  FROM distinct_lines
),
counts AS (
  SELECT search_id, word, count(*) AS n FROM line_words
  WHERE length(word) >= 3 AND word NOT IN ({ARTICLE_STOP_SQL})
    AND NOT list_contains(term_words, word)
  GROUP BY search_id, word
)
{_top_words('counts')}"""


TOP_STAGED_TITLE_WORDS_SQL = _staged_article_words_sql("title")
TOP_STAGED_CONTENT_WORDS_SQL = _staged_article_words_sql("content")
