"""DuckDB reference SQL for the clustering queries.

Distances are summed pairwise, directly from the definition, so these queries independently verify the library's
use of cluster moments. This takes quadratic time, so they are only suitable for small tables.

Point sets have the columns ``trial``, ``point_id``, ``cluster_id`` and ``features``; trials are scored independently.
"""

from trimeter.queries.common_sql import (
    SPLIT_FIELDS_EXPR,
    is_decimal,
    utc_day,
    utc_month,
)

# Round before ordering: floating-point means of equal distances (say, 12 versus 3) can differ in the last digit.
_NEAREST_CLUSTER = "first(target ORDER BY round(distance, 11), target)"


def _is_valid_vector(vector: str, dimension: int) -> str:
    finite_count = f"len(list_filter({vector}, lambda x: isfinite(x)))"
    return (
        f"coalesce(len({vector}) = {dimension} AND {finite_count} = {dimension}, false)"
    )


def _squared_distance(left: str, right: str) -> str:
    return f"list_distance({left}, {right}) ** 2"


def _seeded_uniform(seed: str) -> str:
    return f"('0x' || left(md5({seed} || ':' || point_id), 8))::BIGINT / 4294967296"


def _sample_ctes(t: str, seed: str = "42") -> str:
    """Build the ``sized``, ``sample`` and ``sizes`` CTEs for a stratified sample of ``points``."""
    return f"""
    sized AS (SELECT *, {t} AS t, count(*) OVER (PARTITION BY trial, cluster_id) AS cluster_size FROM points),
    sample AS MATERIALIZED (SELECT * FROM sized WHERE {_seeded_uniform(seed)} < t / cluster_size),
    sizes AS (SELECT DISTINCT trial, cluster_id, cluster_size, least(t, cluster_size) AS expected FROM sized)"""


def _silhouette_ctes(name: str) -> str:
    """Aggregate ``<name>_distances`` (one row per point and ``target`` cluster) into one silhouette per point."""
    return f"""
    {name} AS MATERIALIZED (
        SELECT *, CASE WHEN a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS silhouette
        FROM (SELECT trial, point_id, cluster_id, min(distance) FILTER (target = cluster_id) AS a,
                     min(distance) FILTER (target <> cluster_id) AS b,
                     {_NEAREST_CLUSTER} FILTER (target <> cluster_id) AS rival_id
              FROM {name}_distances GROUP BY trial, point_id, cluster_id))"""


def _exact_silhouette_ctes(
    name: str = "exact", points: str = "points", members: str | None = None
) -> str:
    return f"""
    {name}_distances AS MATERIALIZED (
        SELECT trial, p.point_id, p.cluster_id, q.cluster_id AS target,
               avg({_squared_distance("p.features", "q.features")}) AS distance
        FROM {points} p JOIN {members or points} q USING (trial) GROUP BY ALL),
    {_silhouette_ctes(name)}"""


def _trial_points_cte(points: str, trial_ids: str) -> str:
    return f"points AS (SELECT * REPLACE (unnest({trial_ids})::INT AS trial) FROM ({points}))"


_ESTIMATE_CTES = f"""
    estimate_distances AS MATERIALIZED (
        SELECT p.trial, p.point_id, p.cluster_id, c.cluster_id AS target, count(q.point_id) AS drawn,
               coalesce(sum({_squared_distance("p.features", "q.features")}), 0) AS dist_sum, dist_sum / expected AS distance
        FROM points p JOIN sizes c USING (trial) LEFT JOIN sample q ON q.trial = c.trial AND q.cluster_id = c.cluster_id
        GROUP BY p.trial, p.point_id, p.cluster_id, c.cluster_id, expected),
    {_silhouette_ctes("estimate")}"""

_MAP_ROWS = f"SELECT 0 AS trial, * FROM map_points WHERE cluster_id IS NOT NULL AND {_is_valid_vector('features', 2)}"
_VECTOR_ROWS = (
    f"SELECT 0 AS trial, * FROM feature_points WHERE {_is_valid_vector('features', 24)}"
)
_FEATURE_ROWS = f"{_VECTOR_ROWS} AND cluster_id IS NOT NULL"
_MAP_POINTS_CTE = f"points AS MATERIALIZED ({_MAP_ROWS})"
_FEATURE_POINTS_CTE = f"points AS MATERIALIZED ({_FEATURE_ROWS})"

_PARSED_LINES_CTES = f"""
judged AS (
    SELECT *, CASE WHEN f IS NULL THEN 'blank'
                   WHEN len(f) <> 3 THEN 'field_count'
                   WHEN NOT ({is_decimal("f[1]")} AND {is_decimal("f[2]")}) THEN 'bad_coordinate'
                   WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') THEN 'bad_label'
                   WHEN coalesce(try_cast(f[3] AS INT), -1) NOT IN (0, 1, 2) THEN 'label_range' END AS reason
    FROM (SELECT line_id, line, {SPLIT_FIELDS_EXPR} AS f FROM point_lines)),
points AS MATERIALIZED (
    SELECT 0 AS trial, line_id AS point_id, f[:2]::DOUBLE[] AS features, f[3]::INT AS cluster_id
    FROM judged WHERE reason IS NULL)"""

_LABELS_CTE = """
labels AS (
    SELECT run_id, point_id, first(cluster_id ORDER BY labelled_at DESC, cluster_id) AS cluster_id
    FROM run_labels WHERE cluster_id IS NOT NULL GROUP BY run_id, point_id)"""

_RUN_POINTS_CTES = f"""{_LABELS_CTE},
points AS MATERIALIZED (
    SELECT run_id AS trial, point_id, labels.cluster_id, features
    FROM labels JOIN map_points USING (point_id) WHERE {_is_valid_vector("features", 2)})"""

_OVERALL_AGGREGATES = "count(point_id) AS n_points, count(DISTINCT cluster_id) AS n_clusters, avg(silhouette) AS silhouette"

_REPORT_CTES = f"""{_sample_ctes("20")}, {_ESTIMATE_CTES}, {_exact_silhouette_ctes(points="sample")},
report AS (
    SELECT (SELECT count(*) FROM points) AS n_points, (SELECT count(*) FROM sample) AS n_sampled,
           (SELECT avg(silhouette) FROM estimate) AS approx_silh_full,
           (SELECT avg(silhouette) FROM exact) AS exact_silh_sample)"""

TYPED_POINTS = (
    f"WITH {_PARSED_LINES_CTES} SELECT point_id, features, cluster_id FROM points"
)

REJECTED_POINT_LINES = f"WITH {_PARSED_LINES_CTES} SELECT line_id, line, reason FROM judged WHERE reason IS NOT NULL"

SILHOUETTE_REPORT_OF_LINES = f"""
WITH {_PARSED_LINES_CTES}, {_REPORT_CTES}
SELECT n_points, (SELECT count(reason) FROM judged) AS n_rejected, * EXCLUDE (n_points) FROM report"""

SILHOUETTE_REPORT_OF_MAP_POINTS = (
    f"WITH {_MAP_POINTS_CTE}, {_REPORT_CTES} SELECT * FROM report"
)

SILHOUETTE_REPORT_OF_EMBEDDINGS = f"""
WITH points AS MATERIALIZED (
    SELECT 0 AS trial, vec_id AS point_id, label AS cluster_id, embedding::DOUBLE[] AS features
    FROM embeddings WHERE label IS NOT NULL AND {_is_valid_vector("embedding", 64)}),
{_REPORT_CTES} SELECT * FROM report"""

CLUSTER_SIZES = f"""
WITH {_MAP_POINTS_CTE}
SELECT cluster_id, count(*) AS cluster_size, count(*) / sum(count(*)) OVER () AS share
FROM points GROUP BY cluster_id"""

STRATIFIED_SAMPLE = f"""
WITH {_FEATURE_POINTS_CTE}, {_sample_ctes("20")}
SELECT point_id, cluster_id, features, least(t / cluster_size, 1) AS probability FROM sized
WHERE (('0x' || left(md5('42:' || point_id), 14))::BIGINT // 8) / 2 ** 53 < t / cluster_size"""

SAMPLE_SIZES = f"""
WITH {_trial_points_cte(_FEATURE_ROWS, "[1, 20]")}, {_sample_ctes("trial")}
SELECT trial AS t, cluster_id, sizes.cluster_size, expected AS expected_size, count(point_id) AS sample_size,
       (sum(count(point_id)) OVER (PARTITION BY trial))::BIGINT AS total_sampled
FROM sizes LEFT JOIN sample USING (trial, cluster_id) GROUP BY trial, cluster_id, sizes.cluster_size, expected"""

NEAREST_SAMPLE_POINTS = f"""
WITH {_FEATURE_POINTS_CTE}, {_sample_ctes("20")}
SELECT p.point_id, p.cluster_id, q.point_id AS nearest_id, q.cluster_id AS nearest_cluster_id,
       {_squared_distance("p.features", "q.features")} AS sq_dist
FROM points p LEFT JOIN sample q ON p.point_id <> q.point_id
QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY sq_dist, nearest_id) = 1"""

_CENTROID_CTES = """
axes AS (SELECT point_id, cluster_id, generate_subscripts(features, 1) AS axis, unnest(features) AS x FROM points),
means AS (SELECT cluster_id, axis, favg(x) AS mean FROM axes GROUP BY ALL),
gaps AS (SELECT point_id, cluster_id, sum((x - mean) ** 2) AS sq_dist FROM axes JOIN means USING (cluster_id, axis)
         GROUP BY ALL)"""

CENTROID_DISTANCES = f"WITH {_FEATURE_POINTS_CTE}, {_CENTROID_CTES} SELECT * FROM gaps"

CLUSTER_MEAN_DISTANCES = f"""
WITH {_MAP_POINTS_CTE}, {_sample_ctes("20")}, {_ESTIMATE_CTES}
SELECT point_id, target AS target_cluster_id, dist_sum, distance AS mean_dist_expected,
       dist_sum / nullif(drawn, 0) AS mean_dist_drawn
FROM estimate_distances"""

CLUSTER_DISTANCE_SUMS = (
    f"SELECT point_id, target_cluster_id, dist_sum FROM ({CLUSTER_MEAN_DISTANCES})"
)

COHESION_AND_SEPARATION = f"""
WITH {_FEATURE_POINTS_CTE}, {_sample_ctes("20")}, {_ESTIMATE_CTES} SELECT point_id, cluster_id, a, b FROM estimate"""

ESTIMATED_POINT_SILHOUETTES = f"""
WITH {_MAP_POINTS_CTE}, {_sample_ctes("20")}, {_ESTIMATE_CTES} SELECT point_id, cluster_id, a, b, silhouette FROM estimate"""

EXACT_POINT_SILHOUETTES = f"WITH {_MAP_POINTS_CTE}, {_exact_silhouette_ctes()} SELECT point_id, cluster_id, a, b, silhouette FROM exact"

EXACT_SILHOUETTE = f"WITH {_FEATURE_POINTS_CTE}, {_exact_silhouette_ctes()} SELECT {_OVERALL_AGGREGATES} FROM exact"

ESTIMATES_BY_SAMPLE_SIZE = f"""
WITH {_trial_points_cte(_FEATURE_ROWS, "[1, 20, 40, 200, 1000]")}, {_sample_ctes("trial")}, {_ESTIMATE_CTES},
{_exact_silhouette_ctes(points="(FROM points WHERE trial = 1)")},
figures AS (
    SELECT size AS t, (SELECT count(*) FROM sample WHERE trial = size) AS n_sampled,
           (SELECT avg(silhouette) FROM estimate WHERE trial = size) AS estimate,
           (SELECT avg(silhouette) FROM exact) AS exact_value
    FROM unnest([1, 20, 40, 200, 1000]) AS listed(size))
SELECT *, abs(estimate - exact_value) AS abs_error FROM figures"""

ESTIMATES_BY_SEED = f"""
WITH {_trial_points_cte(_MAP_ROWS, "range(1, 11)")}, {_sample_ctes("20", seed="trial")}, {_ESTIMATE_CTES},
figures AS (
    SELECT seed::INT AS seed, (SELECT count(*) FROM sample WHERE trial = seed) AS n_sampled,
           (SELECT avg(silhouette) FROM estimate WHERE trial = seed) AS estimate
    FROM range(1, 11) AS listed(seed))
SELECT *, avg(estimate) OVER () AS mean_estimate, stddev_samp(estimate) OVER () AS stddev_estimate FROM figures"""

EXPERIMENT_TABLE = " UNION ALL ".join(
    f"""(
WITH {_RUN_POINTS_CTES}, {_sample_ctes(str(t))}, {_ESTIMATE_CTES}, {_exact_silhouette_ctes(points="sample")}
SELECT trial AS run_id, {t} AS t, whole.n_clusters, whole.n_points, coalesce(part.n_points, 0) AS n_sampled,
       whole.silhouette AS approx_silh_full, part.silhouette AS exact_silh_sample
FROM (SELECT trial, {_OVERALL_AGGREGATES} FROM estimate GROUP BY trial) whole
LEFT JOIN (SELECT trial, {_OVERALL_AGGREGATES} FROM exact GROUP BY trial) part USING (trial))"""
    for t in (20, 40, 1000)
)

RUN_VALIDATION = f"""
WITH {_LABELS_CTE},
known AS (SELECT point_id, {_is_valid_vector("features", 2)} AS usable FROM map_points)
SELECT run_id, k, count(usable) AS n_labelled, (SELECT count(*) FROM known) - count(usable) AS n_unlabelled,
       count(point_id) - count(usable) AS n_unknown_points,
       count(DISTINCT cluster_id) FILTER (usable IS NOT NULL) AS n_clusters,
       count(usable) FILTER (k IS NULL OR cluster_id < 0 OR cluster_id >= k) AS n_out_of_range,
       count(*) FILTER (NOT usable) AS n_bad_features,
       coalesce(k >= 1 AND n_clusters = k AND n_out_of_range = 0, false) AS labels_valid
FROM clustering_runs LEFT JOIN labels USING (run_id) LEFT JOIN known USING (point_id) GROUP BY run_id, k"""

RUN_RANKING = f"""
WITH {_RUN_POINTS_CTES}, {_exact_silhouette_ctes()},
figures AS (SELECT run_id, run_name, {_OVERALL_AGGREGATES} FROM clustering_runs LEFT JOIN exact ON trial = run_id GROUP BY ALL)
SELECT *, CASE WHEN silhouette IS NOT NULL
               THEN row_number() OVER (ORDER BY round(silhouette, 6) DESC NULLS LAST, run_id)::INT END AS rank
FROM figures"""

CLUSTER_SILHOUETTES = f"""
WITH {_FEATURE_POINTS_CTE}, {_exact_silhouette_ctes()}
SELECT cluster_id, count(*) AS n_points, avg(silhouette) AS mean_silhouette, min(silhouette) AS min_silhouette,
       max(silhouette) AS max_silhouette, count(*) FILTER (silhouette < -1e-9) AS n_negative
FROM exact GROUP BY cluster_id"""

DAILY_SILHOUETTES = f"""
WITH points AS MATERIALIZED (SELECT * REPLACE ({utc_day("observed_at")} AS trial) FROM ({_MAP_ROWS})), {_exact_silhouette_ctes()}
SELECT trial AS day, {_OVERALL_AGGREGATES} FROM exact GROUP BY trial"""

MISPLACED_POINTS = f"""
WITH {_FEATURE_POINTS_CTE}, {_exact_silhouette_ctes()}
SELECT point_id, cluster_id, rival_id AS better_cluster_id, silhouette FROM exact WHERE silhouette < -1e-9"""

UNLABELLED_POINT_ASSIGNMENTS = f"""
WITH {_FEATURE_POINTS_CTE}, unlabelled AS MATERIALIZED ({_VECTOR_ROWS} AND cluster_id IS NULL),
{_exact_silhouette_ctes(points="unlabelled", members="points")},
nearest AS (
    SELECT point_id, {_NEAREST_CLUSTER} AS cluster_id, min(distance) AS a,
           list(distance ORDER BY distance)[2] AS b
    FROM unlabelled LEFT JOIN exact_distances USING (point_id) GROUP BY point_id)
SELECT *, CASE WHEN a = b THEN 0 ELSE (b - a) / b END AS margin FROM nearest"""

CLUSTER_PROFILES = f"""
WITH {_FEATURE_POINTS_CTE}, {_CENTROID_CTES}, {_exact_silhouette_ctes()},
typical AS (FROM exact QUALIFY a <= min(a) OVER (PARTITION BY cluster_id) * (1 + 1e-8))
SELECT cluster_id, count(*) AS n_points,
       (SELECT list(mean ORDER BY axis) FROM means WHERE cluster_id = gaps.cluster_id) AS centroid,
       sum(sq_dist) AS sse, max(sq_dist) AS max_sq_dist,
       (SELECT min(point_id) FROM typical WHERE cluster_id = gaps.cluster_id) AS medoid_id
FROM gaps GROUP BY cluster_id"""

CLUSTER_PAIR_DISTANCES = f"""
WITH {_FEATURE_POINTS_CTE}, {_exact_silhouette_ctes()}
SELECT cluster_id, target AS other_cluster_id, avg(distance) AS mean_sq_dist,
       count(*) FILTER (rival_id = target) AS n_rival
FROM exact_distances JOIN exact USING (point_id, cluster_id) GROUP BY cluster_id, target"""

CLUSTER_OUTLIERS = f"""
WITH {_MAP_POINTS_CTE}, {_exact_silhouette_ctes()}
SELECT point_id, cluster_id, a, avg(a) OVER (PARTITION BY cluster_id) AS cluster_mean_a FROM exact
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY round(a, 13) DESC, point_id) <= 10"""

_KMEANS_ITERATION_CTES = ",".join(f"""
labels_{i} AS MATERIALIZED (
    SELECT point_id, features, first(c.cluster_id ORDER BY {_squared_distance("features", "centre")}, c.cluster_id) AS cluster_id
    FROM points,
         (SELECT cluster_id, [favg(features[1]), favg(features[2])] AS centre FROM labels_{i - 1} GROUP BY ALL) c
    GROUP BY point_id, features)""" for i in range(1, 11))

REFINED_LABELS = f"""
WITH {_MAP_POINTS_CTE}, labels_0 AS (FROM points), {_KMEANS_ITERATION_CTES}
SELECT point_id, points.cluster_id AS given_cluster_id, labels_10.cluster_id
FROM points JOIN labels_10 USING (point_id)"""

CURRENT_LABELS = """
SELECT run_id, point_id, first(cluster_id ORDER BY labelled_at DESC, cluster_id) AS cluster_id,
       max(labelled_at) AS labelled_at, min(labelled_at) AS first_labelled_at,
       count(DISTINCT cluster_id) > 1 AS relabelled
FROM run_labels WHERE cluster_id IS NOT NULL GROUP BY run_id, point_id"""

CLUSTER_CENTRES_AND_COHESION = f"""
WITH {_MAP_POINTS_CTE}, {_exact_silhouette_ctes()}
SELECT cluster_id, count(*) AS n_points, favg(features[1]) AS centre_x, favg(features[2]) AS centre_y,
       avg(a) AS cohesion, max(observed_at) AS last_observed_at
FROM points JOIN exact USING (point_id, cluster_id) GROUP BY cluster_id"""

LOWEST_DRAW_SAMPLE = f"""
WITH {_MAP_POINTS_CTE}
SELECT point_id, cluster_id, features, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM points
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY {_seeded_uniform("42")}, point_id) <= 20"""

LATER_POINT_SILHOUETTES = f"""
WITH {_MAP_POINTS_CTE},
members AS (FROM points WHERE {utc_day("observed_at")} < DATE '2025-04-01'),
later AS (FROM points ANTI JOIN members USING (point_id)),
{_exact_silhouette_ctes(points="later", members="members")}
SELECT point_id, cluster_id, a, b, silhouette FROM later LEFT JOIN exact USING (point_id, cluster_id)"""

RUN_AGREEMENTS = f"""
WITH standing AS ({CURRENT_LABELS}),
common AS (
    SELECT a.run_id, b.run_id AS other_run_id,
           count(*) OVER (PARTITION BY a.run_id, b.run_id) AS n,
           count(*) OVER (PARTITION BY a.run_id, b.run_id, a.cluster_id) AS n_first,
           count(*) OVER (PARTITION BY a.run_id, b.run_id, b.cluster_id) AS n_second,
           count(*) OVER (PARTITION BY a.run_id, b.run_id, a.cluster_id, b.cluster_id) AS n_both
    FROM standing a JOIN standing b ON a.point_id = b.point_id AND a.run_id < b.run_id),
sums AS (
    SELECT run_id, other_run_id, n, sum(n_first - 1) / 2 AS f, sum(n_second - 1) / 2 AS s, sum(n_both - 1) / 2 AS b,
           f * s / nullif(n * (n - 1) / 2, 0) AS e, avg(ln(n * n_both / (n_first * n_second))) AS information,
           avg(ln(n / n_first) + ln(n / n_second)) / 2 AS entropy
    FROM common GROUP BY run_id, other_run_id, n)
SELECT run_id, other_run_id, n AS n_points, coalesce((b - e) / nullif((f + s) / 2 - e, 0), 1) AS adjusted_rand,
       coalesce(information / nullif(entropy, 0), 1) AS nmi
FROM sums"""

LABELS_BESIDE_BASELINE = """
WITH baseline AS (
    SELECT point_id, min(cluster_id) AS baseline_cluster_id, labelled_at AS baseline_labelled_at FROM run_labels
    WHERE run_id = (SELECT min(run_id) FROM run_labels) AND cluster_id IS NOT NULL GROUP BY point_id, labelled_at)
SELECT entry.*, baseline_cluster_id, baseline_labelled_at
FROM run_labels AS entry
ASOF LEFT JOIN baseline ON entry.point_id = baseline.point_id AND entry.labelled_at >= baseline_labelled_at"""

_VERSION_CTES = """
states AS (
    SELECT run_id, point_id, min(cluster_id) AS cluster_id, labelled_at AS valid_from
    FROM run_labels WHERE cluster_id IS NOT NULL GROUP BY ALL),
changes AS (
    FROM states
    QUALIFY cluster_id IS DISTINCT FROM lag(cluster_id) OVER (PARTITION BY run_id, point_id ORDER BY valid_from)),
versions AS MATERIALIZED (
    SELECT *, lead(valid_from) OVER (PARTITION BY run_id, point_id ORDER BY valid_from) AS valid_to FROM changes)"""

PERIODS_BESIDE_BASELINE = f"""
WITH {_VERSION_CTES}, baseline AS (FROM versions WHERE run_id = (SELECT min(run_id) FROM versions)),
pairs AS (
    SELECT own.run_id, point_id, own.cluster_id, baseline.cluster_id AS baseline_cluster_id,
           greatest(own.valid_from, baseline.valid_from) AS valid_from, least(own.valid_to, baseline.valid_to) AS valid_to
    FROM versions own JOIN baseline USING (point_id) WHERE own.run_id <> baseline.run_id)
FROM pairs WHERE valid_to IS NULL OR valid_from < valid_to"""

MONTHLY_RUN_SILHOUETTES = f"""
WITH {_VERSION_CTES}, months AS (SELECT DISTINCT {utc_month("valid_from")} AS month FROM versions),
labels AS (
    SELECT run_id, month, point_id, first(cluster_id ORDER BY labelled_at DESC, cluster_id) AS cluster_id
    FROM run_labels JOIN months ON {utc_month("labelled_at")} <= month WHERE cluster_id IS NOT NULL GROUP BY ALL),
points AS MATERIALIZED (
    SELECT struct_pack(run_id, month) AS trial, point_id, labels.cluster_id, features
    FROM labels JOIN map_points USING (point_id) WHERE {_is_valid_vector("features", 2)}),
{_exact_silhouette_ctes()}
SELECT trial.run_id AS run_id, trial.month AS month, {_OVERALL_AGGREGATES} FROM exact GROUP BY ALL"""

_DATED_POSITIONS_CTE = f"""
positions AS (
    SELECT cluster_id, {utc_day("observed_at")} AS day, features[1] AS x, features[2] AS y FROM map_points
    WHERE cluster_id IS NOT NULL AND {_is_valid_vector("features", 2)})"""

SCATTER_ROLLUP = f"""
WITH {_DATED_POSITIONS_CTE},
placed AS (
    SELECT 'day' AS level, day AS period, * FROM positions
    UNION ALL SELECT 'month', date_trunc('month', day)::DATE, * FROM positions
    UNION ALL SELECT 'all', NULL, * FROM positions),
measured AS (
    SELECT *, (x - avg(x) OVER own) ** 2 + (y - avg(y) OVER own) ** 2 AS inner_gap,
           (avg(x) OVER own - avg(x) OVER whole) ** 2 + (avg(y) OVER own - avg(y) OVER whole) ** 2 AS outer_gap
    FROM placed WINDOW whole AS (PARTITION BY level, period), own AS (PARTITION BY level, period, cluster_id))
SELECT level, period, count(*) AS n_points, count(DISTINCT cluster_id) AS n_clusters,
       sum(inner_gap) AS within_scatter, sum(outer_gap) AS between_scatter,
       CASE WHEN n_clusters > 1 AND within_scatter >= 1e-12
            THEN (between_scatter / (n_clusters - 1)) / (within_scatter / (n_points - n_clusters)) END AS variance_ratio
FROM measured GROUP BY level, period"""

DRIFT_ALARMS = f"""
WITH RECURSIVE {_DATED_POSITIONS_CTE},
dated AS (SELECT *, dense_rank() OVER (PARTITION BY cluster_id ORDER BY day) AS turn FROM positions WHERE day IS NOT NULL),
days AS (SELECT cluster_id, day, turn, count(*) AS n_points, avg(x) AS day_x, avg(y) AS day_y FROM dated GROUP BY ALL),
outcomes AS MATERIALIZED (
    SELECT days.cluster_id, days.day, days.turn, since, n_points, count(*) AS n_baseline,
           (day_x - avg(x)) ** 2 + (day_y - avg(y)) ** 2 AS shift,
           n_baseline >= 30 AND shift > 9 * (var_pop(x) + var_pop(y)) * (1 / n_points + 1 / n_baseline) + 1e-12 AS alarm
    FROM (SELECT *, unnest(range(1, turn)) AS since FROM days) AS days
    JOIN dated ON dated.cluster_id = days.cluster_id AND dated.turn >= since AND dated.turn < days.turn
    GROUP BY days.cluster_id, days.day, days.turn, since, n_points, day_x, day_y),
walk AS (
    SELECT cluster_id, day, turn, 1::BIGINT AS since, n_points, 0::BIGINT AS n_baseline, NULL::DOUBLE AS shift,
           false AS alarm
    FROM days WHERE turn = 1
    UNION ALL
    SELECT outcomes.* FROM walk JOIN outcomes ON outcomes.cluster_id = walk.cluster_id AND outcomes.turn = walk.turn + 1
                                             AND outcomes.since = if(walk.alarm, walk.turn, walk.since))
SELECT cluster_id, day, n_points, n_baseline, shift, alarm FROM walk"""
