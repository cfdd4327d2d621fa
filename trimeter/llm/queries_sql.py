"""DuckDB reference SQL for the built-in queries expressible in SQL. The rest are tested against brute force."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')".format
_ASCII_LOWER_SQL = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')".format

TEXT_STATISTICS = f"""
WITH texts AS (SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL("body")} AS words FROM documents),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) AS n
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM texts)),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows WHERE n > 1) GROUP BY doc_id),
copies AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len({_WORDS_SQL("line")}) > 0 GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(copies.n, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN copies USING (doc_id)"""

TEXTS_WITHOUT_BOILERPLATE = f"""
WITH texts AS (SELECT text, min(doc_id) AS id, string_split(text, chr(10)) AS parts FROM documents GROUP BY text),
masked AS (
    SELECT *, {_WORDS_SQL("line")} AS raw,
           list_transform(raw, lambda t: if(regexp_matches(t, '[0-9]'), '<*>', t)) AS hidden,
           if(2 * len(list_filter(hidden, lambda t: t = '<*>')) > len(raw), raw, hidden) AS tokens
    FROM (SELECT id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line FROM texts)),
routed AS (
    SELECT tokens, (len(tokens), 'home', tokens[:2]) AS leaf FROM masked
    UNION SELECT tokens, (len(tokens), 'detour', tokens[:5][-3:]) FROM masked WHERE len(tokens) > 3),
fields AS (
    SELECT *, count(nullif(token, '<*>')) OVER (PARTITION BY leaf, place, token) AS support,
           count(nullif(token, '<*>')) OVER (PARTITION BY leaf, tokens) - greatest(len(tokens) * 3 // 10, 2) AS n_kept
    FROM (SELECT *, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM routed)),
templates AS (
    SELECT tokens,
           (leaf, list(if(standing <= greatest(n_kept, (len(tokens) + 1) // 2), token, '<*>') ORDER BY place)) AS form
    FROM (SELECT *, rank() OVER (PARTITION BY leaf, tokens ORDER BY support DESC) AS standing FROM fields)
    GROUP BY leaf, tokens),
shared AS (
    SELECT id, number, len(tokens) AS size, form FROM masked JOIN templates USING (tokens)
    QUALIFY count(DISTINCT id) OVER (PARTITION BY form) >= 3),
unrelated AS (
    SELECT id, true AS is_unrelated
    FROM masked LEFT JOIN (SELECT DISTINCT id, number, size FROM shared) USING (id, number)
    GROUP BY id HAVING 2 * sum(size) <= sum(len(tokens))),
dropped AS (
    SELECT DISTINCT id, number, true AS goes FROM shared LEFT JOIN unrelated USING (id)
    WINDOW alike AS (PARTITION BY form)
    QUALIFY id > min(id) OVER alike OR size < 30 AND count(DISTINCT if(is_unrelated, id, NULL)) OVER alike >= 3),
remains AS (
    SELECT id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS rest, count(goes) AS n
    FROM masked LEFT JOIN dropped USING (id, number) GROUP BY id)
SELECT doc_id, rest AS text, coalesce(n, 0) AS n_dropped_lines
FROM documents LEFT JOIN texts USING (text) LEFT JOIN remains USING (id)"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_ASCII_LOWER_SQL("text")}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL HAVING f >= 30),
absorbed AS (
    SELECT shorter.lang, shorter.words
    FROM (SELECT lang, f, len(words) AS size, unnest([words[:2], words[2:3], words[3:], words[:3], words[2:]]) AS words
          FROM frequent) AS longer
    JOIN frequent AS shorter USING (lang, words) WHERE len(words) < size AND 100 * longer.f >= 80 * shorter.f),
cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r, k,
           (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent ANTI JOIN absorbed USING (lang, words)) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]),
weakest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) QUALIFY rank <= 2000"""
