"""Reference SQL: what each job returns, stated in plain DuckDB SQL.

Each constant computes one job's rows over the input tables registered as
views under their own names (``movie_ratings``, ``movies``, ``rating_lines``,
``job_runs``, ``search_trials``, ``fold_runs``, ``config_draws``). The tests
run the job on Spark and this SQL on DuckDB and compare. The seeded split,
folds and hash directions are MD5-based, so SQL reproduces them exactly.

The SQL is a specification of results, not an execution path: it pairs all
co-rated movies on one machine and is only meant for small test tables.
"""

from __future__ import annotations

import math
from fractions import Fraction


def _d(x: float) -> str:
    """A double literal (DuckDB reads bare decimals as DECIMAL)."""
    return f"{float(x)!r}::DOUBLE"


def _min_cos(t: float) -> str:
    """1 - t^2 / 2, rounded like the cosines: as the root of its square."""
    return _d(math.sqrt(float((1 - Fraction(str(t)) ** 2 / 2) ** 2)))


# ---------------------------------------------------------------- shared CTEs

VALID = f"""
catalog AS (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL),
reasoned AS (
  SELECT r.user_id, r.movie_id, r.rating, r.rated_at,
    CASE WHEN r.movie_id IS NULL THEN 'movie_null'
         WHEN c.movie_id IS NULL THEN 'movie_unknown'
         WHEN r.rating IS NULL THEN 'rating_null'
         WHEN isnan(r.rating) THEN 'rating_nan'
         WHEN r.rating < {_d(0.5)} OR r.rating > {_d(5.0)} THEN 'rating_out_of_range'
    END AS reason
  FROM movie_ratings r LEFT JOIN catalog c ON c.movie_id = r.movie_id
),
valid AS (SELECT user_id, movie_id, rating, rated_at FROM reasoned WHERE reason IS NULL)"""

CLEAN = VALID + """,
clean AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)"""


def _hash32(seed: int, *cols: str) -> str:
    parts = ", ".join(f"{c}::VARCHAR" for c in cols)
    return f"('0x' || substr(md5(concat_ws(':', '{seed}', {parts})), 1, 8))::BIGINT"


SPLIT = CLEAN + f""",
split AS (
  SELECT *, ({_hash32(42, 'user_id', 'movie_id')}::DOUBLE / {_d(2 ** 32)}) < {_d(0.1)} AS is_test FROM clean
),
train AS (SELECT user_id, movie_id, rating FROM split WHERE NOT is_test),
test AS (SELECT user_id, movie_id, rating FROM split WHERE is_test)"""

FOLDS = CLEAN + f""",
folded AS (
  SELECT user_id, movie_id, rating,
         floor({_hash32(42, 'user_id', 'movie_id')} * 10 / {_d(2 ** 32)})::INTEGER AS fold
  FROM clean
)"""


def _pairs(src: str, name: str) -> str:
    """All pairs i < j with a shared rater in ``src`` and their exact cosine."""
    return f"""
{name}_norms AS (SELECT movie_id, sum(rating * rating) AS n2 FROM {src} GROUP BY movie_id),
{name}_dots AS (
  SELECT a.movie_id AS movie_i, b.movie_id AS movie_j, sum(a.rating * b.rating) AS dot
  FROM {src} a JOIN {src} b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2),
{name} AS (
  SELECT d.movie_i, d.movie_j,
         least(sqrt(d.dot * d.dot / (ni.n2 * nj.n2)), {_d(1)}) AS cosine_sim
  FROM {name}_dots d JOIN {name}_norms ni ON ni.movie_id = d.movie_i
                     JOIN {name}_norms nj ON nj.movie_id = d.movie_j
  WHERE ni.n2 > 0 AND nj.n2 > 0)"""


def _graph(pairs: str, name: str, k: int | None = 100) -> str:
    """Both directions of ``pairs``, each movie capped at its k best (cosine desc, neighbour asc)."""
    cap = f"WHERE rank <= {k}" if k is not None else ""
    return f"""
{name}_edges AS (
  SELECT movie_i AS movie_id, movie_j AS neighbor_id, cosine_sim FROM {pairs}
  UNION ALL SELECT movie_j, movie_i, cosine_sim FROM {pairs}),
{name} AS (
  SELECT movie_id, rank, neighbor_id, cosine_sim FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY cosine_sim DESC, neighbor_id ASC)::INTEGER AS rank
    FROM {name}_edges) {cap})"""


def _lsh(src: str, name: str, bucket_length: float, tables: int, seed: int = 42) -> str:
    """Buckets of the movies of ``src``: integer Gaussian weights from MD5, as the jobs draw them."""
    u1 = f"(('0x' || substr(h, 1, 8))::BIGINT::DOUBLE + {_d(0.5)}) / {_d(2 ** 32)}"
    u2 = f"('0x' || substr(h, 9, 8))::BIGINT::DOUBLE / {_d(2 ** 32)}"
    return f"""
{name}_w AS (
  SELECT user_id, table_no,
    floor(sqrt({_d(-2)} * ln({u1})) * cos({_d(2 * math.pi)} * {u2}) * {_d(2 ** 20)} + {_d(0.5)})::BIGINT AS g
  FROM (SELECT user_id, t.table_no,
               md5(concat_ws(':', 'lsh', '{seed}', t.table_no::VARCHAR, user_id::VARCHAR)) AS h
        FROM (SELECT DISTINCT user_id FROM {src}) u
        CROSS JOIN (SELECT range::INTEGER AS table_no FROM range({tables})) t)),
{name}_g2 AS (SELECT table_no, sum(g::DOUBLE * g::DOUBLE) AS g2 FROM {name}_w GROUP BY 1),
{name}_n2 AS (SELECT movie_id, sum(rating * rating) AS n2 FROM {src} GROUP BY 1),
{name}_projected AS (
  SELECT p.movie_id, p.table_no,
         CASE WHEN n.n2 > 0 THEN p.proj / (sqrt(n.n2) * sqrt(g.g2)) ELSE {_d(0)} END AS projection
  FROM (SELECT r.movie_id, w.table_no, sum(r.rating * w.g) AS proj
        FROM {src} r JOIN {name}_w w ON w.user_id = r.user_id GROUP BY 1, 2) p
  JOIN {name}_n2 n ON n.movie_id = p.movie_id JOIN {name}_g2 g ON g.table_no = p.table_no),
{name} AS (SELECT movie_id, table_no, floor(projection / {_d(bucket_length)})::BIGINT AS bucket FROM {name}_projected)"""


def _colliding(pairs: str, buckets: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT p.* FROM {pairs} p
  WHERE EXISTS (SELECT 1 FROM {buckets} bi JOIN {buckets} bj ON bi.table_no = bj.table_no AND bi.bucket = bj.bucket
                WHERE bi.movie_id = p.movie_i AND bj.movie_id = p.movie_j))"""


def _scored(test: str, train: str, graph: str, default: float | None = 3.0) -> str:
    fallback = f"coalesce(p.pred, {_d(default)})" if default is not None else "p.pred"
    return f"""
evidence AS (
  SELECT t.user_id, t.movie_id AS target_id, g.neighbor_id, g.cosine_sim, h.rating AS neighbor_rating
  FROM {test} t JOIN {graph} g ON g.movie_id = t.movie_id
  JOIN {train} h ON h.user_id = t.user_id AND h.movie_id = g.neighbor_id),
preds AS (
  SELECT user_id, target_id, count(*) AS neighbors, sum(cosine_sim) AS weight,
         CASE WHEN sum(cosine_sim) <> 0 THEN sum(cosine_sim * neighbor_rating) / sum(cosine_sim) END AS pred
  FROM evidence GROUP BY 1, 2),
scored AS (
  SELECT t.user_id, t.movie_id, {fallback} AS pred_rating, p.pred IS NULL AS is_fallback,
         t.rating AS actual_rating
  FROM {test} t LEFT JOIN preds p ON p.user_id = t.user_id AND p.target_id = t.movie_id)"""


def _exact_holdout(t: float = 1.2, k: int | None = 100) -> str:
    return "WITH " + SPLIT + "," + _pairs("train", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(t)}),""" + _graph("close", "graph", k) + "," + \
        _scored("test", "train", "graph")


# ---------------------------------------------------------------- ratings

CLEAN_RATINGS = "WITH " + CLEAN + "\nSELECT user_id, movie_id, rating, rated_at FROM clean"

VALIDATE_RATINGS = "WITH " + VALID + """
SELECT user_id, movie_id, rating, rated_at, reason, count(*)::BIGINT AS copies
FROM reasoned WHERE reason IS NOT NULL GROUP BY ALL"""

RATING_QUALITY_SUMMARY = "WITH " + VALID + """,
distinct_rows AS (SELECT user_id, movie_id, rating, rated_at, reason, count(*) AS copies FROM reasoned GROUP BY ALL),
per_key AS (
  SELECT user_id, movie_id, count(*) AS n,
         count(DISTINCT rating) FILTER (WHERE rated_at IS NOT DISTINCT FROM latest) AS latest_ratings
  FROM (SELECT *, max(rated_at) OVER (PARTITION BY user_id, movie_id) AS latest
        FROM distinct_rows WHERE reason IS NULL)
  GROUP BY 1, 2)
SELECT metric, row_count::BIGINT AS row_count FROM (
  SELECT 1 AS o, 'total' AS metric, (SELECT sum(copies) FROM distinct_rows) AS row_count
  UNION ALL SELECT 2, 'repeat', (SELECT sum(copies - 1) FROM distinct_rows)
  UNION ALL SELECT 3, 'movie_null', (SELECT count(*) FROM distinct_rows WHERE reason = 'movie_null')
  UNION ALL SELECT 4, 'movie_unknown', (SELECT count(*) FROM distinct_rows WHERE reason = 'movie_unknown')
  UNION ALL SELECT 5, 'rating_null', (SELECT count(*) FROM distinct_rows WHERE reason = 'rating_null')
  UNION ALL SELECT 6, 'rating_nan', (SELECT count(*) FROM distinct_rows WHERE reason = 'rating_nan')
  UNION ALL SELECT 7, 'rating_out_of_range', (SELECT count(*) FROM distinct_rows WHERE reason = 'rating_out_of_range')
  UNION ALL SELECT 8, 'superseded', (SELECT coalesce(sum(n - 1), 0) FROM per_key)
  UNION ALL SELECT 9, 'conflict', (SELECT count(*) FROM per_key WHERE latest_ratings >= 2)
  UNION ALL SELECT 10, 'kept', (SELECT count(*) FROM per_key))
ORDER BY o"""

RATINGS_PREVIEW = "WITH " + CLEAN + """
SELECT user_id, movie_id, rating, rated_at FROM clean ORDER BY user_id, movie_id LIMIT 5"""

RATING_MATRIX_SHAPE = "WITH " + CLEAN + """
SELECT count(*)::BIGINT AS rating_count, count(DISTINCT user_id)::BIGINT AS user_count,
       count(DISTINCT movie_id)::BIGINT AS movie_count,
       count(*)::DOUBLE / (count(DISTINCT user_id)::DOUBLE * count(DISTINCT movie_id)::DOUBLE) AS density
FROM clean"""

USER_DENSE_INDEX = "WITH " + CLEAN + """
SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS user_idx
FROM (SELECT DISTINCT user_id FROM clean)"""

ATTACH_USER_INDEX = "WITH " + SPLIT + """,
idx AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS user_idx
        FROM (SELECT DISTINCT user_id FROM train))
SELECT t.user_id, t.movie_id, t.rating, i.user_idx FROM train t JOIN idx i USING (user_id)"""

ITEM_PROFILES = "WITH " + CLEAN + """,
idx AS (SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS user_idx
        FROM (SELECT DISTINCT user_id FROM clean))
SELECT movie_id, count(*)::BIGINT AS raters,
       list({'user_idx': user_idx, 'rating': rating} ORDER BY user_idx) AS user_ratings
FROM clean JOIN idx USING (user_id) GROUP BY movie_id"""

HOLDOUT_SPLIT = "WITH " + SPLIT + "\nSELECT user_id, movie_id, is_test FROM split"

ASSIGN_FOLDS = "WITH " + FOLDS + "\nSELECT user_id, movie_id, fold FROM folded"

CV_SPLIT_SIZES = "WITH " + FOLDS + """
SELECT v::INTEGER AS validation_fold,
       count(*) FILTER (WHERE fold NOT IN (v, 9))::BIGINT AS training_rows,
       count(*) FILTER (WHERE fold = v)::BIGINT AS validation_rows,
       count(*) FILTER (WHERE fold = 9)::BIGINT AS reserved_rows
FROM folded CROSS JOIN (SELECT range AS v FROM range(5)) GROUP BY v ORDER BY v"""

DISTINCT_TEST_MOVIES = "WITH " + SPLIT + """
SELECT movie_id, count(*) FILTER (WHERE is_test)::BIGINT AS test_rows, bool_or(NOT is_test) AS in_training
FROM split GROUP BY movie_id HAVING count(*) FILTER (WHERE is_test) > 0"""

CONSTANT_BASELINE_METRICS = "WITH " + SPLIT + f"""
SELECT count(*)::BIGINT AS test_rows, sqrt(avg(({_d(3)} - rating) * ({_d(3)} - rating))) AS rmse,
       avg(abs({_d(3)} - rating)) AS mae, avg(rating) AS mean_rating
FROM test"""

# ---------------------------------------------------------------- graphs

EXACT_ITEM_PAIRS = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + f"""
SELECT movie_i, movie_j, cosine_sim, sqrt(greatest({_d(0)}, {_d(2)} - {_d(2)} * cosine_sim)) AS distance
FROM all_pairs WHERE cosine_sim > {_min_cos(1.2)}"""

SYMMETRIC_ITEM_GRAPH = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(1.2)})
SELECT movie_i AS movie_id, movie_j AS neighbor_id, cosine_sim FROM close
UNION ALL SELECT movie_j, movie_i, cosine_sim FROM close"""

TOP_K_NEIGHBORS = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(1.2)}),""" + _graph("close", "graph") + """
SELECT movie_id, rank, neighbor_id, cosine_sim FROM graph"""

PAIR_COUNTS_BY_THRESHOLD = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + """,
ts AS (SELECT * FROM (VALUES """ + ", ".join(f"({_d(t)}, {_min_cos(t)})" for t in (1.0, 1.2, 1.3, 1.35, 1.4)) + """)
       v(threshold, min_cosine))
SELECT ts.threshold, ts.min_cosine,
  (SELECT count(*) FROM all_pairs p WHERE p.cosine_sim > ts.min_cosine)::BIGINT AS pairs,
  (SELECT count(DISTINCT m) FROM (SELECT movie_i AS m, cosine_sim FROM all_pairs
                                  UNION ALL SELECT movie_j, cosine_sim FROM all_pairs) e
   WHERE e.cosine_sim > ts.min_cosine)::BIGINT AS movies_with_pairs
FROM ts ORDER BY ts.threshold"""

LSH_ITEM_BUCKETS = "WITH " + CLEAN + "," + _lsh("clean", "buckets", 2.0, 1) + """
SELECT movie_id, table_no, bucket FROM buckets"""

LSH_BUCKET_SIZES = "WITH " + CLEAN + "," + _lsh("clean", "buckets", 2.0, 1) + """
SELECT table_no, bucket, count(*)::BIGINT AS movie_count,
       (count(*) * (count(*) - 1) // 2)::BIGINT AS candidate_pairs
FROM buckets GROUP BY 1, 2"""

LSH_ITEM_PAIRS = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(1.2)}),""" + _lsh("clean", "buckets", 2.0, 1) + \
    "," + _colliding("close", "buckets", "found") + f"""
SELECT movie_i, movie_j, cosine_sim, sqrt(greatest({_d(0)}, {_d(2)} - {_d(2)} * cosine_sim)) AS distance FROM found"""

LSH_RECALL = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(1.2)}),""" + _lsh("clean", "buckets", 2.0, 1) + \
    "," + _colliding("close", "buckets", "found") + f"""
SELECT {_d(2.0)} AS bucket_length, 1::INTEGER AS num_hash_tables, {_d(1.2)} AS threshold,
       (SELECT count(*) FROM close)::BIGINT AS exact_pairs, (SELECT count(*) FROM found)::BIGINT AS found_pairs,
       CASE WHEN (SELECT count(*) FROM close) > 0
            THEN (SELECT count(*) FROM found)::DOUBLE / (SELECT count(*) FROM close)::DOUBLE END AS recall"""

LSH_THRESHOLD_GRID = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + "," + _lsh("clean", "buckets", 2.0, 9) + """,
lengths AS (SELECT range / 10::DOUBLE AS bucket_length FROM range(5, 21)),
thresholds AS (SELECT * FROM (VALUES """ + ", ".join(f"({_d(n / 10)}, {_min_cos(n / 10)})" for n in range(1, 15)) + """) v(threshold, bound)),
met AS (
  SELECT p.cosine_sim, b.bucket_length,
         min(i.table_no) FILTER (floor(i.projection / b.bucket_length) = floor(j.projection / b.bucket_length)) AS first_table
  FROM all_pairs p JOIN buckets_projected i ON i.movie_id = p.movie_i
  JOIN buckets_projected j ON j.movie_id = p.movie_j AND j.table_no = i.table_no CROSS JOIN lengths b
  GROUP BY p.movie_i, p.movie_j, p.cosine_sim, b.bucket_length),
counted AS (
  SELECT b.bucket_length, l.range::INTEGER AS num_hash_tables, t.threshold, count(m.cosine_sim)::BIGINT AS exact_pairs,
         count(m.cosine_sim) FILTER (m.first_table < l.range)::BIGINT AS found_pairs
  FROM lengths b CROSS JOIN range(1, 10) l CROSS JOIN thresholds t
  LEFT JOIN met m ON m.bucket_length = b.bucket_length AND m.cosine_sim > t.bound
  GROUP BY 1, 2, 3)
SELECT *, found_pairs::DOUBLE / nullif(exact_pairs, 0) AS recall FROM counted"""

SIMILAR_MOVIES_LSH = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(1.2)}),""" + _lsh("clean", "buckets", 2.0, 1) + \
    "," + _colliding("close", "buckets", "found") + "," + _graph("found", "graph") + """
SELECT movie_id, rank, neighbor_id, cosine_sim FROM graph"""

# ---------------------------------------------------------------- holdout

HOLDOUT_RUN_EXACT = _exact_holdout() + "\nSELECT user_id, movie_id, pred_rating, actual_rating FROM scored"

TARGET_NEIGHBOR_EVIDENCE = _exact_holdout() + """
SELECT user_id, target_id, neighbor_id, cosine_sim, neighbor_rating FROM evidence"""

WEIGHTED_PREDICTIONS = _exact_holdout() + """
SELECT user_id, target_id, pred AS pred_rating, neighbors::BIGINT AS neighbors, weight FROM preds"""

SCORE_ALL_TARGETS = _exact_holdout() + """
SELECT user_id, movie_id, pred_rating, is_fallback, actual_rating FROM scored"""

SCORE_COVERED_TARGETS = _exact_holdout() + """
SELECT user_id, movie_id, pred_rating, actual_rating FROM scored WHERE NOT is_fallback"""

PREDICTIONS_CSV_ROUNDTRIP = _exact_holdout() + """
SELECT user_id, movie_id, pred_rating, actual_rating FROM scored"""

HOLDOUT_METRICS = _exact_holdout() + """
SELECT count(*)::BIGINT AS scored_rows, count(*) FILTER (WHERE NOT is_fallback)::BIGINT AS covered,
       sqrt(avg((pred_rating - actual_rating) * (pred_rating - actual_rating))) AS rmse,
       avg(abs(pred_rating - actual_rating)) AS mae
FROM scored"""

PREDICTION_COVERAGE = _exact_holdout() + """,
reasons AS (
  SELECT CASE WHEN NOT EXISTS (SELECT 1 FROM train h WHERE h.user_id = s.user_id) THEN 'unseen_user'
              WHEN NOT EXISTS (SELECT 1 FROM train h WHERE h.movie_id = s.movie_id) THEN 'unseen_movie'
              WHEN NOT EXISTS (SELECT 1 FROM graph g WHERE g.movie_id = s.movie_id) THEN 'no_neighbors'
              WHEN s.is_fallback THEN 'no_rated_neighbor' ELSE 'covered' END AS reason
  FROM scored s),
names AS (SELECT * FROM (VALUES (0, 'covered'), (1, 'unseen_user'), (2, 'unseen_movie'), (3, 'no_neighbors'),
                                (4, 'no_rated_neighbor')) v(pos, reason))
SELECT n.reason, count(r.reason)::BIGINT AS test_rows,
       CASE WHEN (SELECT count(*) FROM reasons) > 0
            THEN count(r.reason)::DOUBLE / (SELECT count(*) FROM reasons)::DOUBLE END AS share
FROM names n LEFT JOIN reasons r ON r.reason = n.reason GROUP BY n.pos, n.reason ORDER BY n.pos"""

RESTRICT_GRAPH_TO_TARGETS = _exact_holdout() + """
SELECT movie_id, rank, neighbor_id, cosine_sim FROM graph
WHERE movie_id IN (SELECT movie_id FROM test)"""

CF_BEATS_CONSTANT = _exact_holdout(1.4) + f"""
SELECT count(*) FILTER (WHERE NOT is_fallback)::BIGINT AS covered,
  sqrt(avg((pred_rating - actual_rating) ^ 2) FILTER (WHERE NOT is_fallback)) AS rmse_model,
  avg(abs(pred_rating - actual_rating)) FILTER (WHERE NOT is_fallback) AS mae_model,
  sqrt(avg(({_d(3)} - actual_rating) ^ 2) FILTER (WHERE NOT is_fallback)) AS rmse_constant,
  avg(abs({_d(3)} - actual_rating)) FILTER (WHERE NOT is_fallback) AS mae_constant,
  sqrt(avg((pred_rating - actual_rating) ^ 2)) AS rmse_all
FROM scored"""


def _sweep_part(t: float) -> str:
    return f"""
SELECT {_d(t)} AS threshold,
  (SELECT count(*) FROM all_pairs WHERE cosine_sim > {_min_cos(t)})::BIGINT AS pairs,
  count(*) FILTER (WHERE p.pred IS NOT NULL)::BIGINT AS covered,
  sqrt(avg((coalesce(p.pred, {_d(3)}) - t.rating) ^ 2)) AS rmse,
  avg(abs(coalesce(p.pred, {_d(3)}) - t.rating)) AS mae
FROM test t LEFT JOIN (
  SELECT e.user_id, e.target_id, sum(e.cosine_sim * e.r) / sum(e.cosine_sim) AS pred
  FROM (SELECT t2.user_id, t2.movie_id AS target_id, g.cosine_sim, h.rating AS r
        FROM test t2 JOIN (SELECT * FROM (
               SELECT movie_id, neighbor_id, cosine_sim,
                      row_number() OVER (PARTITION BY movie_id ORDER BY cosine_sim DESC, neighbor_id) AS rank
               FROM (SELECT movie_i AS movie_id, movie_j AS neighbor_id, cosine_sim FROM all_pairs
                     WHERE cosine_sim > {_min_cos(t)}
                     UNION ALL SELECT movie_j, movie_i, cosine_sim FROM all_pairs
                     WHERE cosine_sim > {_min_cos(t)})) WHERE rank <= 100) g ON g.movie_id = t2.movie_id
        JOIN train h ON h.user_id = t2.user_id AND h.movie_id = g.neighbor_id) e
  GROUP BY 1, 2) p ON p.user_id = t.user_id AND p.target_id = t.movie_id"""


THRESHOLD_SWEEP = "WITH " + SPLIT + "," + _pairs("train", "all_pairs") + "\n" + \
    "\nUNION ALL".join(_sweep_part(t) for t in (1.2, 1.3, 1.35, 1.4))

RECOMMEND_TOP_N = "WITH " + CLEAN + "," + _pairs("clean", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(1.2)}),""" + _graph("close", "graph") + """,
cand AS (
  SELECT h.user_id, g.movie_id, sum(g.cosine_sim * h.rating) / sum(g.cosine_sim) AS score, count(*) AS evidence
  FROM clean h JOIN graph g ON g.neighbor_id = h.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM clean r WHERE r.user_id = h.user_id AND r.movie_id = g.movie_id)
  GROUP BY 1, 2 HAVING sum(g.cosine_sim) > 0)
SELECT user_id, rank, movie_id, score, evidence FROM (
  SELECT user_id, movie_id, score, evidence::BIGINT AS evidence,
         row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, evidence DESC, movie_id ASC)::INTEGER
           AS rank
  FROM cand) WHERE rank <= 10"""

# ---------------------------------------------------------------- cross-validation

CV_FOLD_METRICS_EXACT = "WITH " + FOLDS + f""",
vfolds AS (SELECT range::INTEGER AS v FROM range(5)),
tr AS (SELECT v.v, f.* FROM folded f CROSS JOIN vfolds v WHERE f.fold NOT IN (v.v, 9)),
norms AS (SELECT v, movie_id, sum(rating * rating) AS n2 FROM tr GROUP BY 1, 2),
dots AS (SELECT a.v, a.movie_id AS movie_i, b.movie_id AS movie_j, sum(a.rating * b.rating) AS dot
         FROM tr a JOIN tr b ON a.v = b.v AND a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2, 3),
cos AS (SELECT d.v, d.movie_i, d.movie_j, least(sqrt(d.dot * d.dot / (ni.n2 * nj.n2)), {_d(1)}) AS cosine_sim
        FROM dots d JOIN norms ni ON ni.v = d.v AND ni.movie_id = d.movie_i
                    JOIN norms nj ON nj.v = d.v AND nj.movie_id = d.movie_j),
ts AS (SELECT * FROM (VALUES {", ".join(f"({_d(t)}, {_min_cos(t)})" for t in (1.3, 1.35, 1.4))}) x(threshold, mc)),
edges AS (SELECT c.v, ts.threshold, c.movie_i AS movie_id, c.movie_j AS neighbor_id, c.cosine_sim
          FROM cos c JOIN ts ON c.cosine_sim > ts.mc
          UNION ALL
          SELECT c.v, ts.threshold, c.movie_j, c.movie_i, c.cosine_sim FROM cos c JOIN ts ON c.cosine_sim > ts.mc),
targets AS (SELECT v.v, ts.threshold, f.user_id, f.movie_id, f.rating
            FROM folded f JOIN vfolds v ON f.fold = v.v CROSS JOIN ts),
preds AS (SELECT t.v, t.threshold, t.user_id, t.movie_id, sum(e.cosine_sim * h.rating) / sum(e.cosine_sim) AS pred
          FROM targets t JOIN edges e ON e.v = t.v AND e.threshold = t.threshold AND e.movie_id = t.movie_id
          JOIN tr h ON h.v = t.v AND h.user_id = t.user_id AND h.movie_id = e.neighbor_id
          GROUP BY 1, 2, 3, 4),
per_fold AS (
  SELECT t.threshold, t.v AS validation_fold, count(p.pred)::BIGINT AS covered,
         sqrt(avg((coalesce(p.pred, {_d(3)}) - t.rating) ^ 2)) AS rmse,
         avg(abs(coalesce(p.pred, {_d(3)}) - t.rating)) AS mae
  FROM targets t LEFT JOIN preds p ON p.v = t.v AND p.threshold = t.threshold AND p.user_id = t.user_id
                                  AND p.movie_id = t.movie_id
  GROUP BY 1, 2)
SELECT threshold, validation_fold, covered, rmse, mae FROM per_fold
UNION ALL
SELECT threshold, NULL::INTEGER, sum(covered)::BIGINT, avg(rmse), avg(mae) FROM per_fold GROUP BY threshold"""

# ---------------------------------------------------------------- export lines

def _final_test_part(bucket_length: float, tables: int, t: float) -> str:
    return "SELECT * FROM (WITH " + FOLDS + """,
train AS (SELECT user_id, movie_id, rating FROM folded WHERE fold <> 9),
test AS (SELECT user_id, movie_id, rating FROM folded WHERE fold = 9),""" + _pairs("train", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(t)}),""" + _lsh("train", "buckets", bucket_length, tables) + \
        "," + _colliding("close", "buckets", "found") + "," + _graph("found", "graph", None) + "," + \
        _scored("test", "train", "graph") + f"""
SELECT '({bucket_length}, {tables}, {t})' AS config_key, {_d(bucket_length)} AS bucket_length, {tables} AS num_hash_tables,
       {_d(t)} AS threshold, count(*)::BIGINT AS test_rows, count_if(is_fallback)::BIGINT AS fallback_rows,
       sqrt(avg((pred_rating - actual_rating) ^ 2)) AS rmse, avg(abs(pred_rating - actual_rating)) AS mae,
       sqrt(avg(({_d(3)} - actual_rating) ^ 2)) AS constant_rmse
FROM scored)"""


SHORTLIST_FINAL_TEST = "\nUNION ALL\n".join(_final_test_part(*c) for c in ((0.8, 3, 1.2), (2.0, 1, 1.2), (0.6, 3, 0.9)))

LINES = r"""
cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r]+|[ \t\r]+$', '', 'g') AS c
  FROM rating_lines),
fields AS (SELECT *, string_split(c, '::') AS f FROM cleaned),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
    CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS m,
    CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS r,
    CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts
  FROM fields),
parsed_lines AS (
  SELECT *,
    CASE WHEN c = '' OR lower(c) = 'userid::movieid::rating::timestamp' THEN 'skipped'
         WHEN len(f) = 4 AND u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL AND ts IS NOT NULL THEN 'parsed'
         ELSE 'rejected' END AS status,
    CASE WHEN c = '' OR lower(c) = 'userid::movieid::rating::timestamp' THEN NULL
         WHEN len(f) <> 4 THEN 'field_count' WHEN u IS NULL THEN 'bad_user' WHEN m IS NULL THEN 'bad_movie'
         WHEN r IS NULL THEN 'bad_rating' WHEN ts IS NULL THEN 'bad_timestamp' END AS reason,
    try_strptime(regexp_extract(file_name, 'ratings_(\d{8})\.dat', 1), '%Y%m%d')::DATE AS delivery_day
  FROM typed),
accepted AS (
  SELECT p.file_name, p.line_no, p.u AS user_id, p.m AS movie_id, p.r AS rating, p.ts AS rated_ts,
         to_timestamp(p.ts) AS rated_at
  FROM parsed_lines p
  WHERE p.status = 'parsed' AND p.r >= 0.5 AND p.r <= 5.0 AND p.m IN (SELECT movie_id FROM movies)),
feed_latest AS (
  SELECT user_id, movie_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_ts DESC, rating DESC) AS rn
    FROM accepted) WHERE rn = 1)"""

CONVERT_RATING_LINES = "WITH " + LINES + """
SELECT file_name, line_no, u AS user_id, m AS movie_id, r AS rating, ts AS rated_ts
FROM parsed_lines WHERE status = 'parsed'"""

RATING_LINE_REJECTS = "WITH " + LINES + """
SELECT file_name, line_no, reason, line FROM parsed_lines WHERE status = 'rejected'"""

LATE_FEED_LINES = "WITH " + LINES + """
SELECT file_name, line_no, u AS user_id, m AS movie_id, to_timestamp(ts) AS rated_at, delivery_day,
       ceil(((delivery_day - DATE '1970-01-01')::BIGINT * 86400 - ts) / 86400.0)::INTEGER AS days_late
FROM parsed_lines
WHERE status = 'parsed' AND ts < (delivery_day - DATE '1970-01-01')::BIGINT * 86400"""

FEED_FILE_STATS_STREAM = "WITH " + LINES + """
SELECT file_name, any_value(delivery_day) AS delivery_day, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE status = 'skipped')::BIGINT AS skipped,
       count(*) FILTER (WHERE status = 'parsed')::BIGINT AS parsed,
       count(*) FILTER (WHERE status = 'rejected')::BIGINT AS rejected,
       count(*) FILTER (WHERE status = 'parsed'
                        AND ts < (delivery_day - DATE '1970-01-01')::BIGINT * 86400)::BIGINT AS late
FROM parsed_lines GROUP BY file_name"""

INGEST_RATING_STREAM = "WITH " + LINES + """
SELECT user_id, movie_id, rating, rated_at FROM feed_latest"""

_MERGED = CLEAN + "," + LINES + """,
cands AS (SELECT user_id, movie_id, rating, rated_at, 'ratings' AS source FROM clean
          UNION ALL SELECT user_id, movie_id, rating, rated_at, 'feed' FROM feed_latest),
merged AS (SELECT user_id, movie_id, rating, rated_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC, source = 'ratings' DESC) AS rn
  FROM cands) WHERE rn = 1)"""

MERGE_FEED_INTO_RATINGS = "WITH " + _MERGED + "\nSELECT user_id, movie_id, rating, rated_at, source FROM merged"

REFRESH_NEIGHBOR_GRAPH = "WITH " + _MERGED + "," + _pairs("clean", "old_pairs") + "," + _pairs("merged", "new_pairs") + f""",
old_close AS (SELECT * FROM old_pairs WHERE cosine_sim > {_min_cos(1.2)}),
new_close AS (SELECT * FROM new_pairs WHERE cosine_sim > {_min_cos(1.2)}),""" + \
    _graph("old_close", "old_graph") + "," + _graph("new_close", "new_graph") + """
SELECT movie_id, neighbor_id, o.cosine_sim AS old_cosine, n.cosine_sim AS new_cosine,
       CASE WHEN o.cosine_sim IS NULL THEN 'added' WHEN n.cosine_sim IS NULL THEN 'dropped' ELSE 'kept' END AS change
FROM old_graph o FULL JOIN new_graph n USING (movie_id, neighbor_id)"""

PREDICT_FEED_RATINGS = "WITH " + CLEAN + "," + LINES + "," + _pairs("clean", "all_pairs") + f""",
close AS (SELECT * FROM all_pairs WHERE cosine_sim > {_min_cos(1.2)}),""" + _graph("close", "graph") + "," + \
    _scored("feed_latest", "clean", "graph") + """
SELECT user_id, movie_id, pred_rating, is_fallback, actual_rating FROM scored"""

LOAD_RATINGS_CSV = """
SELECT user_id, movie_id, rating, floor(epoch_us(rated_at) / 1000000)::BIGINT AS rated_ts FROM movie_ratings"""

# ---------------------------------------------------------------- run log

_LABEL = "nullif(regexp_extract(input_file, '(\\d+[Mk])', 1), '')"
_NAME = ("CASE WHEN strpos(regexp_extract(input_file, '[^/]*$'), '.') > 0 "
         "THEN regexp_replace(regexp_extract(input_file, '[^/]*$'), '\\.[^.]*$', '') "
         "ELSE regexp_extract(input_file, '[^/]*$') END")
_RUN_AT = "timezone('UTC', try_strptime(run_stamp, '%Y%m%d_%H%M%S'))"
_ORDER = "CASE dataset WHEN '100k' THEN 1 WHEN '1M' THEN 2 WHEN '10M' THEN 3 WHEN '20M' THEN 4 WHEN '25M' THEN 5 END"

RUN_LOG_TYPED = f"""
SELECT input_file, {_LABEL} AS dataset, {_NAME} AS dataset_name, {_RUN_AT} AS run_at, elapsed_s, rmse, mae,
       bucket_length, num_hash_tables, threshold, repartitions,
       CASE WHEN repartitions = 'spark_choice' THEN 'spark_choice'
            WHEN repartitions IS NOT NULL THEN 'manual' END AS partitioning
FROM job_runs ORDER BY run_at DESC NULLS LAST"""

FILTER_RUNS_BY_PARTITIONING = """
SELECT CASE WHEN repartitions = 'spark_choice' THEN 'spark_choice' ELSE 'manual' END AS mode,
       input_file, elapsed_s, rmse, mae, bucket_length, num_hash_tables, threshold, repartitions, run_stamp
FROM job_runs"""

RUN_SUMMARY_BY_DATASET = f"""
SELECT dataset, count(*)::BIGINT AS runs,
  quantile_cont(elapsed_s, 0.5) AS seconds_median, min(elapsed_s) AS seconds_min, max(elapsed_s) AS seconds_max,
  quantile_cont(rmse, 0.5) AS rmse_median, min(rmse) AS rmse_min, max(rmse) AS rmse_max,
  quantile_cont(mae, 0.5) AS mae_median, min(mae) AS mae_min, max(mae) AS mae_max
FROM (SELECT *, {_LABEL} AS dataset FROM job_runs) WHERE dataset IS NOT NULL
GROUP BY dataset ORDER BY {_ORDER} NULLS LAST, dataset"""

DATASET_RUN_ORDER = f"""
SELECT dataset, ({_ORDER})::INTEGER AS dataset_pos, input_file, run_stamp, rmse
FROM (SELECT *, {_LABEL} AS dataset FROM job_runs) WHERE dataset IS NOT NULL
ORDER BY dataset_pos NULLS LAST, dataset, run_stamp DESC"""

DATASET_NAME_AND_LABEL = f"""
SELECT input_file, run_stamp, {_NAME} AS dataset_name, {_LABEL} AS dataset, {_RUN_AT} AS run_at
FROM (SELECT DISTINCT input_file, run_stamp FROM job_runs)"""

RMSE_BOX_STATS = f"""
WITH keyed AS (
  SELECT CASE WHEN repartitions = 'spark_choice' THEN 'spark_choice' ELSE 'manual' END AS partitioning,
         {_LABEL} AS dataset, rmse FROM job_runs),
q AS (SELECT partitioning, dataset, count(*) AS runs, quantile_cont(rmse, 0.25) AS q1,
             quantile_cont(rmse, 0.5) AS median, quantile_cont(rmse, 0.75) AS q3
      FROM keyed WHERE dataset IS NOT NULL GROUP BY 1, 2),
w AS (SELECT q.*, min(k.rmse) FILTER (WHERE k.rmse >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(k.rmse) FILTER (WHERE k.rmse <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM q JOIN keyed k USING (partitioning, dataset) GROUP BY ALL)
SELECT * FROM (
  SELECT w.partitioning, w.dataset, any_value(w.runs)::BIGINT AS runs, any_value(w.q1) AS q1,
         any_value(w.median) AS median, any_value(w.q3) AS q3, any_value(w.whisker_low) AS whisker_low,
         any_value(w.whisker_high) AS whisker_high,
         count(*) FILTER (WHERE k.rmse < w.whisker_low OR k.rmse > w.whisker_high)::BIGINT AS outliers
  FROM w JOIN keyed k USING (partitioning, dataset)
  GROUP BY w.partitioning, w.dataset)
ORDER BY partitioning, {_ORDER} NULLS LAST, dataset"""

RUN_LOG_APPEND = """
SELECT * FROM (
  SELECT input_file, elapsed_s, rmse, mae, bucket_length, num_hash_tables, threshold, repartitions, run_stamp
  FROM job_runs
  UNION ALL
  SELECT 'data/check.csv', 1.5::DOUBLE, 1.0::DOUBLE, 0.8::DOUBLE, 2.0::DOUBLE, 1::INTEGER, 1.2::DOUBLE, '8',
         '20990101_000000')
ORDER BY run_stamp DESC"""

# ---------------------------------------------------------------- trials

_KEY = ("'(' || bucket_length::DOUBLE::VARCHAR || ', ' || num_hash_tables::INTEGER::VARCHAR || ', ' "
        "|| threshold::DOUBLE::VARCHAR || ')'")

CONFIG_KEY_TEXT = f"SELECT draw_id, {_KEY} AS config_key FROM config_draws"

TRIAL_STORE_LOAD = f"""
SELECT store, bucket_length, num_hash_tables, threshold, {_KEY} AS config_key, n_validations, rmse, mae, seconds
FROM (SELECT *, row_number() OVER (PARTITION BY store, bucket_length, num_hash_tables, threshold
                                   ORDER BY rmse, seconds) AS rn FROM search_trials) WHERE rn = 1"""

TRIAL_LEADERBOARD = """
SELECT store, rank, config_key, rmse_3, seconds_whole FROM (
  SELECT store, config_key, round_even(rmse, 3) AS rmse_3, round_even(seconds, 0)::BIGINT AS seconds_whole,
         row_number() OVER (PARTITION BY store ORDER BY round_even(rmse, 3), config_key)::INTEGER AS rank
  FROM search_trials) WHERE rank <= 10"""

TRIAL_PARETO_FRONT = """
SELECT a.store, a.config_key, a.seconds, a.rmse,
       NOT EXISTS (SELECT 1 FROM search_trials b WHERE b.store = a.store AND b.seconds <= a.seconds
                   AND b.rmse <= a.rmse AND (b.seconds < a.seconds OR b.rmse < a.rmse)) AS on_front
FROM search_trials a"""

_LATEST_FOLDS = """
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY store, bucket_length, num_hash_tables, threshold, fold
                               ORDER BY finished_at DESC) AS rn
  FROM fold_runs WHERE fold BETWEEN 0 AND 4) WHERE rn = 1)"""

SUMMARIZE_FOLD_RUNS = "WITH " + _LATEST_FOLDS + f"""
SELECT store, {_KEY} AS config_key, bucket_length, num_hash_tables, threshold, 5::INTEGER AS n_validations,
       avg(rmse) AS rmse, avg(mae) AS mae, avg(round_even(seconds, 2)) AS seconds
FROM latest GROUP BY store, bucket_length, num_hash_tables, threshold
HAVING count(*) = 5 AND count(*) FILTER (WHERE error IS NULL) = 5"""

PENDING_CONFIGS = f"""
SELECT store, bucket_length, num_hash_tables, threshold, {_KEY} AS config_key,
       min(draw_id) AS first_draw_id, count(*)::BIGINT AS draws
FROM config_draws d
WHERE NOT EXISTS (SELECT 1 FROM search_trials s WHERE s.store = d.store AND s.bucket_length = d.bucket_length
                  AND s.num_hash_tables = d.num_hash_tables AND s.threshold = d.threshold)
GROUP BY store, bucket_length, num_hash_tables, threshold"""

FAILED_FOLD_REPORT = r"""
SELECT store, config_key, fold, finished_at, error_line,
       regexp_replace(split_part(error_line, ':', 1), '^\s+|\s+$', '', 'g') AS error_class
FROM (SELECT *, regexp_replace(split_part(error, chr(10), 1), '^\s+|\s+$', '', 'g') AS error_line
      FROM fold_runs WHERE error IS NOT NULL)"""

SEARCH_PROGRESS = "WITH " + _LATEST_FOLDS + """,
all_latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY store, bucket_length, num_hash_tables, threshold, fold
                               ORDER BY finished_at DESC) AS rn FROM fold_runs) WHERE rn = 1),
stores AS (SELECT store FROM config_draws UNION SELECT store FROM search_trials UNION SELECT store FROM fold_runs),
drawn AS (SELECT DISTINCT store, bucket_length, num_hash_tables, threshold FROM config_draws),
stored AS (SELECT DISTINCT store, bucket_length, num_hash_tables, threshold FROM search_trials),
complete AS (SELECT store, bucket_length, num_hash_tables, threshold FROM latest
             GROUP BY ALL HAVING count(*) = 5 AND count(*) FILTER (WHERE error IS NULL) = 5),
failed AS (SELECT DISTINCT store, bucket_length, num_hash_tables, threshold FROM all_latest WHERE error IS NOT NULL)
SELECT s.store,
  (SELECT count(*) FROM drawn d WHERE d.store = s.store)::BIGINT AS drawn,
  (SELECT count(*) FROM stored d WHERE d.store = s.store)::BIGINT AS stored,
  (SELECT count(*) FROM drawn d WHERE d.store = s.store AND NOT EXISTS (
     SELECT 1 FROM stored t WHERE t.store = d.store AND t.bucket_length = d.bucket_length
       AND t.num_hash_tables = d.num_hash_tables AND t.threshold = d.threshold))::BIGINT AS pending,
  (SELECT count(*) FROM complete d WHERE d.store = s.store)::BIGINT AS complete,
  (SELECT count(*) FROM failed d WHERE d.store = s.store)::BIGINT AS failed
FROM stores s"""

TRIALS_KEYED_JSON_ROUNDTRIP = """
SELECT config_key, bucket_length, num_hash_tables, threshold, n_validations, rmse, mae, seconds
FROM search_trials WHERE store = 'local'"""


REFERENCE_SQL = {
    "clean_ratings": CLEAN_RATINGS,
    "validate_ratings": VALIDATE_RATINGS,
    "rating_quality_summary": RATING_QUALITY_SUMMARY,
    "ratings_preview": RATINGS_PREVIEW,
    "rating_matrix_shape": RATING_MATRIX_SHAPE,
    "user_dense_index": USER_DENSE_INDEX,
    "attach_user_index": ATTACH_USER_INDEX,
    "item_profiles": ITEM_PROFILES,
    "holdout_split": HOLDOUT_SPLIT,
    "assign_folds": ASSIGN_FOLDS,
    "cv_split_sizes": CV_SPLIT_SIZES,
    "distinct_test_movies": DISTINCT_TEST_MOVIES,
    "constant_baseline_metrics": CONSTANT_BASELINE_METRICS,
    "holdout_run_exact": HOLDOUT_RUN_EXACT,
    "target_neighbor_evidence": TARGET_NEIGHBOR_EVIDENCE,
    "weighted_predictions": WEIGHTED_PREDICTIONS,
    "score_all_targets": SCORE_ALL_TARGETS,
    "score_covered_targets": SCORE_COVERED_TARGETS,
    "predictions_csv_roundtrip": PREDICTIONS_CSV_ROUNDTRIP,
    "holdout_metrics": HOLDOUT_METRICS,
    "prediction_coverage": PREDICTION_COVERAGE,
    "restrict_graph_to_targets": RESTRICT_GRAPH_TO_TARGETS,
    "cf_beats_constant": CF_BEATS_CONSTANT,
    "threshold_sweep": THRESHOLD_SWEEP,
    "recommend_top_n": RECOMMEND_TOP_N,
    "feed_file_stats_stream": FEED_FILE_STATS_STREAM,
    "ingest_rating_stream": INGEST_RATING_STREAM,
}


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return dict(REFERENCE_SQL)
