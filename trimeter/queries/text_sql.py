"""DuckDB SQL equivalents of the text queries."""

from trimeter.queries.common_sql import utc_day, utc_month

_UTF16_LENGTH = r"(2 * length(word) - length(regexp_replace(word, '[\x{10000}-\x{10FFFF}]', '', 'g')))"

_TOKEN_CTES = """
docs AS (
    SELECT *, CASE WHEN text = '' OR rtrim(text, ' ') <> '' THEN string_split(rtrim(text, ' '), ' ') END AS words
    FROM doc_lines),
tokens AS (
    SELECT doc_id, feed, arrived_at, generate_subscripts(words, 1)::INT AS position, unnest(words) AS word FROM docs)"""

_WHITESPACE_TOKEN_CTES = r"""
docs AS (SELECT * FROM documents),
tokens AS (SELECT lang, unnest(regexp_extract_all(text, '[^ \t\r\n]+')) AS word FROM docs)"""

_SUMMARY_SELECT = f"""
SELECT (SELECT count(*) FROM docs) AS n_documents, count(*) AS n_distinct_words,
       (sum({_UTF16_LENGTH}) // count(*))::BIGINT AS avg_word_length, avg({_UTF16_LENGTH}) AS avg_word_length_exact
FROM (SELECT DISTINCT word FROM tokens)"""

FILE_LINES = r"""
WITH pieces AS (SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS pieces FROM documents),
files AS (SELECT doc_id, CASE WHEN pieces[-1] = '' THEN array_pop_back(pieces) ELSE pieces END AS lines FROM pieces)
SELECT doc_id AS file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS text FROM files"""

DOCUMENT_COUNT = "SELECT count(*) AS n_documents FROM doc_lines"

WORDS_IN_ORDER = f"WITH {_TOKEN_CTES} SELECT doc_id, position, word FROM tokens"

TERM_FREQUENCIES = (
    f"WITH {_TOKEN_CTES} SELECT doc_id, word, count(*) AS n FROM tokens GROUP BY ALL"
)

WORD_COUNTS = f"WITH {_TOKEN_CTES} SELECT word, count(*) AS n FROM tokens GROUP BY word"

ONE_LINE_CORPUS_SUMMARY = f"WITH {_TOKEN_CTES} {_SUMMARY_SELECT}"

MULTI_LINE_CORPUS_SUMMARY = f"WITH {_WHITESPACE_TOKEN_CTES} {_SUMMARY_SELECT}"

DISTINCT_WORD_COUNT = f"SELECT n_distinct_words FROM ({ONE_LINE_CORPUS_SUMMARY})"

AVERAGE_WORD_LENGTH = (
    f"SELECT avg_word_length, avg_word_length_exact FROM ({ONE_LINE_CORPUS_SUMMARY})"
)

LANGUAGE_SUMMARIES = f"""
WITH {_WHITESPACE_TOKEN_CTES},
counts AS (
    SELECT lang, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_langs FROM tokens GROUP BY lang, word),
langs AS (SELECT lang, count(*) AS n_documents FROM docs GROUP BY lang)
SELECT langs.lang, n_documents, coalesce(sum(n), 0)::BIGINT AS n_words, count(word) AS n_distinct_words,
       count(*) FILTER (n_langs = 1) AS n_exclusive_words, (sum({_UTF16_LENGTH}) // count(word))::BIGINT AS avg_word_length
FROM langs LEFT JOIN counts ON langs.lang IS NOT DISTINCT FROM counts.lang GROUP BY langs.lang, n_documents"""

TOP_WORDS_BY_FEED = f"""
WITH {_TOKEN_CTES},
counts AS (SELECT feed, word, count(*) AS n, count(DISTINCT doc_id) AS n_documents FROM tokens GROUP BY ALL)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY n DESC, word)::INT AS rank, word, n, n_documents,
       n / sum(n) OVER (PARTITION BY feed) AS share
FROM counts QUALIFY rank <= 20"""

WORD_LENGTH_DISTRIBUTION = f"""
WITH {_TOKEN_CTES}
SELECT {_UTF16_LENGTH}::INT AS word_length, count(DISTINCT word) AS n_distinct_words, count(*) AS n_occurrences
FROM tokens GROUP BY ALL"""

DOCUMENT_WORD_STATS = f"""
WITH counts AS ({TERM_FREQUENCIES})
SELECT doc_id, coalesce(sum(n), 0)::BIGINT AS n_words, count(word) AS n_distinct_words,
       (sum({_UTF16_LENGTH}) // count(word))::BIGINT AS avg_word_length, first(word ORDER BY n DESC, word) AS top_word
FROM doc_lines LEFT JOIN counts USING (doc_id) GROUP BY doc_id"""

VOCABULARY_GROWTH = f"""
WITH {_TOKEN_CTES},
debuts AS (SELECT {_UTF16_LENGTH} AS length, min({utc_day("arrived_at")}) AS debut FROM tokens GROUP BY word),
days AS (SELECT {utc_day("arrived_at")} AS day, count(*) AS n_documents FROM docs GROUP BY ALL)
SELECT day, n_documents, count(*) FILTER (debut = day) AS n_new_words, count(debut) AS vocabulary_size,
       avg(length) AS avg_word_length_exact
FROM days LEFT JOIN debuts ON debut <= day GROUP BY day, n_documents"""

FEED_SILHOUETTES = f"""
WITH {_TOKEN_CTES},
counts AS (SELECT doc_id, feed, word, count(*) AS n FROM tokens WHERE feed IS NOT NULL GROUP BY ALL),
terms AS (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY doc_id)) AS weight FROM counts),
points AS (SELECT DISTINCT doc_id, feed FROM terms),
sizes AS (SELECT feed AS target, count(*) AS size FROM points GROUP BY feed),
totals AS (SELECT feed AS target, word, sum(weight) AS total FROM terms GROUP BY ALL),
dots AS (SELECT doc_id, target, sum(weight * total) AS dot FROM terms JOIN totals USING (word) GROUP BY ALL),
distances AS (
    SELECT doc_id, feed, target, round(2 - 2 * coalesce(dot, 0) / size, 13) AS distance
    FROM (FROM points, sizes) LEFT JOIN dots USING (doc_id, target)),
ab AS (
    SELECT feed, min(distance) FILTER (target = feed) AS a, min(distance) FILTER (target <> feed) AS b
    FROM distances GROUP BY doc_id, feed)
SELECT feed, count(*) AS n_documents, avg(CASE WHEN a = b THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM ab GROUP BY feed"""

WORD_COUNTS_WITH_MONTHS = f"""
WITH {_TOKEN_CTES}
SELECT word, count(*) AS n, count(DISTINCT doc_id) AS n_documents,
       min({utc_month("arrived_at")}) AS first_load, max({utc_month("arrived_at")}) AS last_load
FROM tokens GROUP BY word"""

WORD_COUNTS_WITH_TIMES = f"""
WITH {_TOKEN_CTES}
SELECT word, count(*) AS n, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen FROM tokens GROUP BY word"""

EXACT_VOCABULARY_OVERLAP = f"""
WITH {_TOKEN_CTES},
vocabularies AS (SELECT feed, list(DISTINCT word) AS words FROM tokens WHERE feed IS NOT NULL GROUP BY feed)
SELECT own.feed, other.feed AS other_feed, len(list_intersect(own.words, other.words)) AS shared_words,
       len(own.words) - shared_words AS only_feed_words, len(other.words) - shared_words AS only_other_words
FROM vocabularies AS own JOIN vocabularies AS other ON own.feed < other.feed"""
