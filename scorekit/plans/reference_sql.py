"""Independent SQL statements of what some jobs return.

Each constant is plain SQL over the tables registered as views under their
own names (DuckDB dialect).  They restate a job's result from its
definition, without the job's plan, and serve as its test.
"""

# Confusion counts at score > 0.5 with positive precision and recall.
CONFUSION_COUNTS_SQL = """
WITH s AS (
  SELECT model_name, split, score, label FROM scored_orders
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
c AS (
  SELECT model_name, split,
         CAST(sum(CASE WHEN score > 0.5 AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(sum(CASE WHEN score > 0.5 AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN score <= 0.5 AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
         CAST(sum(CASE WHEN score <= 0.5 AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn
  FROM s GROUP BY model_name, split)
SELECT model_name, split, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN round(tp / (tp + fp), 3) END AS pos_precision,
       CASE WHEN tp + fn > 0 THEN round(tp / (tp + fn), 3) END AS pos_recall
FROM c
"""

# Exact AUC: bad rows times (good rows scored lower + half the tied good rows).
ROC_AUC_SQL = """
WITH s AS (
  SELECT model_name, split, score, label FROM scored_orders
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
h AS (
  SELECT model_name, split, score,
         CAST(sum(label) AS DOUBLE) AS bad, CAST(sum(1 - label) AS DOUBLE) AS good
  FROM s GROUP BY model_name, split, score),
r AS (
  SELECT *, coalesce(sum(good) OVER (PARTITION BY model_name, split ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM h)
SELECT model_name, split,
       CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(bad * (below + good / 2)) / (sum(bad) * sum(good)) END AS auc
FROM r GROUP BY model_name, split
"""

# Observed training-score percentiles v[ceil(n * i / 100)], i = 1..99.
SCORE_QUANTILES_SQL = """
WITH s AS (
  SELECT model_name, score FROM scored_orders
  WHERE split = 'train' AND score IS NOT NULL AND NOT isnan(score)),
r AS (
  SELECT model_name, score,
         row_number() OVER (PARTITION BY model_name ORDER BY score) AS rn,
         count(*) OVER (PARTITION BY model_name) AS n
  FROM s),
p AS (SELECT DISTINCT model_name, n FROM r),
q AS (SELECT model_name, n, i FROM p, range(1, 100) t(i))
SELECT q.model_name, CAST(q.i AS INTEGER) AS percentile, r.score AS quantile
FROM q JOIN r ON r.model_name = q.model_name AND r.rn = (q.n * q.i + 99) // 100
"""

# Split counts per model and feature, ranked ascending by count then name.
FEATURE_IMPORTANCE_SQL = """
WITH c AS (
  SELECT model_name, feature AS feature_name, CAST(count(*) AS BIGINT) AS feature_score
  FROM model_trees WHERE leaf_value IS NULL AND feature IS NOT NULL
  GROUP BY model_name, feature)
SELECT model_name, feature_name, feature_score,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY feature_score, feature_name)
            AS INTEGER) AS rank
FROM c
"""

# Predicted class at the strict 0.5 threshold.
THRESHOLD_SCORE_SQL = """
SELECT order_id, model_name, score, label,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted
FROM scored_orders
"""

# Rows with a known vehicle class and an order type in 1..2 (null as -1).
VALID_ROWS_SQL = """
SELECT order_id, dt, label, order_vehicle_id, order_type, loaded_at
FROM order_samples
WHERE coalesce(order_vehicle_id, -1) <> -1 AND coalesce(order_type, -1) BETWEEN 1 AND 2
"""

# Out-of-time periods from the SPLIT settings, dirty days left out.
OUT_OF_TIME_SPLIT_SQL = """
WITH st AS (
  SELECT name, trim(regexp_replace(value, '\\s+#.*$', '')) AS v
  FROM train_settings WHERE section = 'SPLIT'),
b AS (
  SELECT CAST(max(CASE WHEN name = 'train_begin' THEN v END) AS DATE) AS tb,
         CAST(max(CASE WHEN name = 'train_end' THEN v END) AS DATE) AS te,
         CAST(max(CASE WHEN name = 'test_begin' THEN v END) AS DATE) AS sb,
         CAST(max(CASE WHEN name = 'test_end' THEN v END) AS DATE) AS se,
         max(CASE WHEN name = 'dirty_days' THEN replace(v, ' ', '') END) AS dd
  FROM st)
SELECT o.order_id, o.loaded_at, o.dt, o.label,
       CASE WHEN o.dt BETWEEN b.tb AND b.te THEN 'train' ELSE 'test' END AS period
FROM order_samples o, b
WHERE (o.dt BETWEEN b.tb AND b.te OR o.dt BETWEEN b.sb AND b.se)
  AND NOT list_contains(string_split(b.dd, ','), CAST(o.dt AS VARCHAR))
"""

# Ten exact left-closed score buckets: cuts v[ceil(n * i / 10)], i = 1..9.
SCORE_BUCKETS_SQL = """
WITH s AS (
  SELECT model_name, split, score, label FROM scored_orders
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
r AS (
  SELECT model_name, split, score,
         row_number() OVER (PARTITION BY model_name, split ORDER BY score) AS rn,
         count(*) OVER (PARTITION BY model_name, split) AS n
  FROM s),
cuts AS (
  SELECT DISTINCT r.model_name, r.split, r.score AS cut
  FROM r, range(1, 10) t(i) WHERE r.rn = (r.n * t.i + 9) // 10),
b AS (
  SELECT s.*, (SELECT count(*) FROM cuts c
               WHERE c.model_name = s.model_name AND c.split = s.split AND c.cut <= s.score)
              AS bucket
  FROM s),
g AS (
  SELECT model_name, split, bucket, min(score) AS min_score, max(score) AS max_score,
         CAST(count(*) AS BIGINT) AS order_num, CAST(sum(label) AS BIGINT) AS bad_num,
         CAST(sum(1 - label) AS BIGINT) AS good_num
  FROM b GROUP BY model_name, split, bucket)
SELECT model_name, split,
       CAST(row_number() OVER (PARTITION BY model_name, split ORDER BY bucket) AS INTEGER) AS seq,
       min_score, max_score, order_num, bad_num, good_num
FROM g
"""

# Track records: for every day, each order's latest delivery known by then.
HISTORY_FEATURES_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, loaded_at, dt, user_id, driver_id, label, is_prepaid FROM order_samples),
known AS (
  SELECT day.dt AS day, d.* FROM (SELECT DISTINCT dt FROM d) day
  JOIN d ON d.loaded_at < CAST(CAST(day.dt AS VARCHAR) || ' 00:00:00+00' AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY day.dt, d.order_id ORDER BY d.loaded_at DESC) = 1),
h AS (SELECT * FROM known WHERE dt BETWEEN day - 30 AND day - 1),
u AS (
  SELECT day, user_id, count(*) AS n, avg(label) FILTER (label IN (0, 1)) AS bad,
         avg(label) FILTER (label IN (0, 1) AND is_prepaid = 1) AS prepaid FROM h GROUP BY day, user_id),
v AS (
  SELECT day, driver_id, count(*) AS n, avg(label) FILTER (label IN (0, 1)) AS bad,
         avg(label) FILTER (label IN (0, 1) AND is_prepaid = 1) AS prepaid FROM h GROUP BY day, driver_id)
SELECT d.order_id, d.loaded_at,
       coalesce(u.n, 0) AS user_orders_30d, u.bad AS user_bad_rate_30d, u.prepaid AS user_prepaid_bad_rate_30d,
       CASE WHEN d.driver_id IS NOT NULL THEN coalesce(v.n, 0) END AS driver_orders_30d,
       v.bad AS driver_bad_rate_30d, v.prepaid AS driver_prepaid_bad_rate_30d
FROM d LEFT JOIN u ON u.day = d.dt AND u.user_id = d.user_id
       LEFT JOIN v ON v.day = d.dt AND v.driver_id = d.driver_id
"""

REFERENCE_SQL = {
    "confusion_matrix": CONFUSION_COUNTS_SQL,
    "roc_auc": ROC_AUC_SQL,
    "score_quantiles": SCORE_QUANTILES_SQL,
    "feature_importance": FEATURE_IMPORTANCE_SQL,
    "threshold_score": THRESHOLD_SCORE_SQL,
    "filter_valid_rows": VALID_ROWS_SQL,
    "split_out_of_time": OUT_OF_TIME_SPLIT_SQL,
    "score_buckets": SCORE_BUCKETS_SQL,
    "add_history_features": HISTORY_FEATURES_SQL,
}
