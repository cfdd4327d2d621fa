"""DuckDB SQL equivalents of the rating queries."""

from trimeter.queries.common_sql import (
    SPLIT_FIELDS_EXPR,
    is_decimal,
    utc_day,
    utc_month,
)

_PARSED_LINES_CTES = f"""
fields AS (SELECT line_id, line, {SPLIT_FIELDS_EXPR} AS f FROM rating_lines),
judged AS (
    SELECT *, CASE WHEN f IS NULL THEN 'blank'
                   WHEN len(f) % 4 IN (1, 2) THEN 'short_record'
                   WHEN len(list_filter(f, lambda x, i: i % 4 = 3 AND NOT {is_decimal("x")})) > 0 THEN 'bad_rating'
              END AS reason
    FROM fields),
usable AS (
    SELECT line_id, (i // 4 + 1)::INT AS record_no, f[i] AS product_id, f[i + 1] AS user_id, f[i + 2]::DOUBLE AS rating
    FROM (SELECT line_id, f, unnest(range(1, len(f), 4)) AS i FROM judged WHERE reason IS NULL))"""

_VALID_RATINGS_CTE = "usable AS (SELECT * FROM ratings WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating))"

_RANK_ORDER = "round(max_norm_rating, 6) DESC, product_id"

_SCORE_CTES = f"""
normalized AS (
    SELECT *, avg(rating) OVER by_user AS user_mean, count(*) OVER by_user AS user_ratings,
           rating - avg(rating) OVER by_user AS norm_rating
    FROM usable WINDOW by_user AS (PARTITION BY user_id)),
scores AS (SELECT product_id, max(norm_rating) AS max_norm_rating FROM normalized GROUP BY product_id),
ranked AS (SELECT row_number() OVER (ORDER BY {_RANK_ORDER})::INT AS rank, * FROM scores)"""

_REPORT_SELECT = """
SELECT *, 'Product ' || product_id || ' maxNormRating ' || (max_norm_rating + 0.0)::FLOAT::VARCHAR AS line
FROM ranked WHERE rank <= 10"""

RAW_RATING_LINES = "SELECT line_id, line FROM rating_lines"

TYPED_RATINGS = f"WITH {_PARSED_LINES_CTES} SELECT * FROM usable"

REJECTED_RATING_LINES = f"WITH {_PARSED_LINES_CTES} SELECT line_id, line, reason FROM judged WHERE reason IS NOT NULL"

TOP_PRODUCTS_OF_LINES = f"WITH {_PARSED_LINES_CTES}, {_SCORE_CTES} {_REPORT_SELECT}"

USER_MEANS_OF_LINES = f"""
WITH {_PARSED_LINES_CTES} SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM usable GROUP BY user_id"""

USER_MEANS = f"""
WITH {_VALID_RATINGS_CTE} SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM usable GROUP BY user_id"""

NORMALIZED_RATINGS = f"WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES} SELECT product_id, user_id, rating, norm_rating FROM normalized"

NORMALIZED_RATINGS_AS_OF = f"""
WITH {_VALID_RATINGS_CTE}
SELECT product_id, user_id, rated_at, rating, count(*) OVER so_far AS n_so_far,
       rating - avg(rating) OVER so_far AS norm_rating
FROM usable WHERE rated_at IS NOT NULL WINDOW so_far AS (PARTITION BY user_id ORDER BY rated_at)"""

PRODUCT_SCORES = f"WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES} SELECT * FROM scores"

PRODUCT_PROFILES = f"""
WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES}
SELECT product_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating,
       avg(norm_rating) AS mean_norm_rating, min(norm_rating) AS min_norm_rating, max(norm_rating) AS max_norm_rating,
       count(*) FILTER (norm_rating > 1e-9) AS n_above_mean
FROM normalized GROUP BY product_id"""

TOP_PRODUCTS = (
    f"WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES} SELECT * FROM ranked WHERE rank <= 10"
)

TOP_PRODUCTS_REPORT = f"WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES} {_REPORT_SELECT}"

TOP_PRODUCTS_EXPLAINED = f"""
WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES}
SELECT rank, product_id, max_norm_rating, count(*) OVER (PARTITION BY product_id) AS product_ratings,
       user_id, rating, user_mean, user_ratings
FROM ranked JOIN normalized USING (product_id) WHERE rank <= 10
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(norm_rating, 6) DESC, user_id, rating DESC) = 1"""

TOP_RATER_HISTORIES = f"""
WITH {_VALID_RATINGS_CTE}, raters AS (SELECT user_id, min(rank) AS best_rank FROM ({TOP_PRODUCTS_EXPLAINED}) GROUP BY user_id)
SELECT user_id, product_id, rated_at, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS norm_rating, best_rank
FROM usable JOIN raters USING (user_id)"""

SCORES_WITHOUT_TOP_RATERS = f"""
WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES}, raters AS (SELECT DISTINCT user_id, true AS withdrawn FROM ({TOP_PRODUCTS_EXPLAINED}))
SELECT product_id, count(*) AS n_ratings, max(norm_rating) AS max_norm_rating, count(withdrawn) AS n_withdrawn,
       max(norm_rating) FILTER (withdrawn IS NULL) AS max_without
FROM normalized LEFT JOIN raters USING (user_id) GROUP BY product_id HAVING n_withdrawn > 0"""

TOP_PRODUCTS_BY_MONTH = f"""
WITH {_VALID_RATINGS_CTE},
dated AS (SELECT *, {utc_month("rated_at")} AS month FROM usable WHERE rated_at IS NOT NULL),
normalized AS (SELECT *, rating - avg(rating) OVER (PARTITION BY month, user_id) AS norm_rating FROM dated),
scores AS (SELECT month, product_id, max(norm_rating) AS max_norm_rating FROM normalized GROUP BY ALL)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY {_RANK_ORDER})::INT AS rank, product_id, max_norm_rating
FROM scores QUALIFY rank <= 10"""

PRODUCT_RANKING = f"""
WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES}
SELECT product_id, max_norm_rating, rank::BIGINT AS rank,
       rank() OVER (ORDER BY round(max_norm_rating, 6) DESC) AS shared_rank
FROM ranked"""

SIMILAR_PRODUCTS = f"""
WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES},
entries AS (SELECT user_id, product_id, avg(norm_rating) AS value FROM normalized GROUP BY ALL),
lengths AS (SELECT product_id, sqrt(sum(value * value)) AS length FROM entries GROUP BY product_id),
unit AS (SELECT user_id, product_id, value / length AS value FROM entries JOIN lengths USING (product_id)
         WHERE length >= 1e-9),
pairs AS (
    SELECT p.product_id, q.product_id AS neighbour_id, count(*) AS n_common, sum(p.value * q.value) AS similarity
    FROM unit p JOIN unit q ON p.user_id = q.user_id AND p.product_id <> q.product_id GROUP BY ALL)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 6) DESC, neighbour_id)::INT AS rank,
       neighbour_id, n_common, similarity
FROM pairs WHERE n_common >= 5 AND round(similarity, 6) > 0 QUALIFY rank <= 10"""

_ALS_ITERATION_CTES = ",".join(f"""
levels_{i} AS MATERIALIZED (
    SELECT user_id, avg(rating - effect) AS level FROM usable JOIN effects_{i - 1} USING (product_id) GROUP BY ALL),
effects_{i} AS MATERIALIZED (
    SELECT product_id, count(*) AS n, avg(rating - level) AS effect
    FROM usable JOIN levels_{i} USING (user_id) GROUP BY ALL)""" for i in range(1, 11))

PRODUCT_EFFECTS = f"""
WITH {_VALID_RATINGS_CTE}, effects_0 AS (SELECT DISTINCT product_id, 0 AS effect FROM usable), {_ALS_ITERATION_CTES}
SELECT product_id, effects_1.n AS n_ratings, effects_1.effect AS first_effect, effects_10.effect
FROM effects_1 JOIN effects_10 USING (product_id)"""

CURRENT_RATINGS = f"""
WITH {_VALID_RATINGS_CTE} SELECT user_id, product_id, rating, rated_at, arrived_at FROM usable
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY rated_at DESC NULLS LAST, arrived_at DESC, rating DESC) = 1"""

PRODUCT_SCORES_AFTER_LOADS = f"""
WITH {_VALID_RATINGS_CTE},
dated AS (SELECT *, {utc_month("arrived_at")} AS month FROM usable),
normalized AS (
    SELECT after, product_id, rating - avg(rating) OVER (PARTITION BY after, user_id) AS norm_rating
    FROM dated JOIN (SELECT DISTINCT month AS after FROM dated) ON month <= after),
scores AS (SELECT after, product_id, count(*) AS n, max(norm_rating) AS score FROM normalized GROUP BY ALL),
moves AS (SELECT *, abs(score - lag(score) OVER (PARTITION BY product_id ORDER BY after)) AS shift FROM scores)
SELECT product_id, max(n) AS n_ratings, arg_max(score, after) AS max_norm_rating,
       max(after) FILTER (shift IS NULL OR shift > 1e-9) AS changed_in
FROM moves GROUP BY product_id"""

DAILY_PRODUCT_RATINGS = f"""
WITH {_VALID_RATINGS_CTE}
SELECT {utc_day("rated_at")} AS day, product_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       max(rating) AS max_rating
FROM (SELECT DISTINCT product_id, user_id, rating, rated_at FROM usable WHERE rated_at IS NOT NULL) GROUP BY ALL"""

RATER_AGREEMENTS = f"""
WITH {_VALID_RATINGS_CTE}, {_SCORE_CTES},
opinions AS (SELECT user_id, product_id, avg(norm_rating) AS opinion FROM normalized GROUP BY ALL),
compared AS (
    SELECT own.user_id, own.product_id, own.opinion, avg(other.opinion) AS consensus
    FROM opinions own JOIN opinions other ON own.product_id = other.product_id AND own.user_id <> other.user_id
    GROUP BY ALL)
SELECT user_id, count(consensus) AS n_compared, sqrt(avg((opinion - consensus) ** 2)) AS rms_gap,
       CASE WHEN least(var_pop(opinion), var_pop(consensus)) >= 1e-9 THEN corr(opinion, consensus) END AS agreement
FROM (SELECT DISTINCT user_id FROM usable) LEFT JOIN compared USING (user_id) GROUP BY user_id"""

_TIMED_RATINGS_CTES = f"""{_VALID_RATINGS_CTE},
timed AS (
    SELECT product_id, user_id, rated_at, epoch_us(rated_at) AS micros, rating,
           rating - avg(rating) OVER (PARTITION BY user_id) AS norm_rating
    FROM usable WHERE rated_at IS NOT NULL)"""

_MICROS_PER_HOUR = 3_600_000_000

RATING_ANOMALIES = f"""
WITH {_TIMED_RATINGS_CTES}
SELECT product_id, user_id, rated_at, rating, norm_rating, count(*) OVER history AS n_history,
       avg(norm_rating) OVER history AS level,
       CASE WHEN stddev_pop(norm_rating) OVER history >= 0.001
            THEN (norm_rating - level) / stddev_pop(norm_rating) OVER history END AS anomaly
FROM timed
WINDOW history AS (PARTITION BY product_id ORDER BY micros RANGE BETWEEN {720 * _MICROS_PER_HOUR} PRECEDING AND 1 PRECEDING)"""

RATING_BURSTS = f"""
WITH {_TIMED_RATINGS_CTES},
windows AS (
    SELECT product_id, micros, count(*) OVER (PARTITION BY product_id) AS n_product,
           count(*) OVER (PARTITION BY product_id ORDER BY micros RANGE BETWEEN CURRENT ROW AND {24 * _MICROS_PER_HOUR} FOLLOWING) AS n
    FROM timed),
busy AS (
    SELECT *, coalesce(micros - lag(micros) OVER (PARTITION BY product_id ORDER BY micros) > {24 * _MICROS_PER_HOUR}, true) AS opens
    FROM (SELECT DISTINCT product_id, micros FROM windows
          WHERE n >= 4 AND n * (SELECT count(DISTINCT {utc_day("rated_at")}) FROM timed) >= 3 * n_product)),
periods AS (
    SELECT product_id AS product, min(micros) AS opened, max(micros) + {24 * _MICROS_PER_HOUR} AS closed
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY product_id ORDER BY micros) AS chain FROM busy)
    GROUP BY product_id, chain),
marked AS (SELECT * FROM timed LEFT JOIN periods ON product = product_id AND micros BETWEEN opened AND closed),
quiet AS (SELECT product_id, avg(norm_rating) AS quiet_mean FROM marked WHERE opened IS NULL GROUP BY product_id)
SELECT product_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(norm_rating) AS mean_norm_rating,
       any_value(quiet_mean) AS quiet_mean_norm_rating
FROM marked LEFT JOIN quiet USING (product_id) WHERE opened IS NOT NULL GROUP BY product_id, opened"""

RATER_SESSIONS = f"""
WITH {_TIMED_RATINGS_CTES},
gaps AS (SELECT *, micros - lag(micros) OVER (PARTITION BY user_id ORDER BY micros) AS gap FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (gap > {_MICROS_PER_HOUR // 2}) OVER (PARTITION BY user_id ORDER BY micros) AS session FROM gaps)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
       count(DISTINCT product_id) AS n_products, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session"""
