"""Reference SQL (DuckDB dialect) for the evaluation of stored model runs."""

_CELLS = """
cells AS (
  SELECT r.run_id, l.label, p.prediction,
         (SELECT count(*) FROM model_predictions m
          WHERE m.run_id = r.run_id AND m.label = l.label AND m.prediction = p.prediction) AS n
  FROM (SELECT DISTINCT run_id FROM model_predictions) r,
       (SELECT unnest([0, 1, 2]) AS label) l, (SELECT unnest([0, 1, 2]) AS prediction) p),
per_class AS (
  SELECT run_id, label AS c,
         sum(n) FILTER (WHERE prediction = label) AS tp,
         sum(n) AS support,
         (SELECT sum(n) FROM cells x WHERE x.run_id = cells.run_id AND x.prediction = cells.label) AS predicted
  FROM cells GROUP BY run_id, label),
pr AS (
  SELECT run_id, c, support,
         CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END::DOUBLE AS p,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END::DOUBLE AS r
  FROM per_class),
prf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END::DOUBLE AS f FROM pr),
totals AS (SELECT run_id, sum(support) AS n, sum(p * support) / sum(support) AS wp,
                  sum(r * support) / sum(support) AS wr, sum(f * support) / sum(support) AS wf,
                  avg(p) AS mp, avg(r) AS mr, avg(f) AS mf
           FROM prf GROUP BY run_id)"""

CONFUSION_MATRIX_SQL = f"""WITH {_CELLS}
SELECT run_id, CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction, n FROM cells"""

CLASSIFICATION_METRICS_SQL = f"""WITH {_CELLS}
SELECT t.run_id, CAST(t.n AS BIGINT) AS n,
       ((SELECT sum(tp) FROM per_class x WHERE x.run_id = t.run_id) / t.n)::DOUBLE AS accuracy,
       t.wp::DOUBLE AS weighted_precision, t.wr::DOUBLE AS weighted_recall, t.wf::DOUBLE AS weighted_f1
FROM totals t"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_CELLS}
SELECT run_id, ['negative', 'neutral', 'positive'][c + 1] AS class_name, p AS precision, r AS recall, f AS f1,
       CAST(support AS BIGINT) AS support FROM prf
UNION ALL
SELECT run_id, 'macro avg', mp::DOUBLE, mr::DOUBLE, mf::DOUBLE, CAST(n AS BIGINT) FROM totals
UNION ALL
SELECT run_id, 'weighted avg', wp::DOUBLE, wr::DOUBLE, wf::DOUBLE, CAST(n AS BIGINT) FROM totals"""

COMPARE_MODELS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY recorded_at DESC, run_id DESC) AS rn
    FROM model_runs WHERE slice_pct = '80/20') WHERE rn = 1),
long AS (
  SELECT model, 'accuracy' AS metric, accuracy AS v FROM latest
  UNION ALL SELECT model, 'weighted_f1', weighted_f1 FROM latest
  UNION ALL SELECT model, 'feature_extraction_seconds', feature_extraction_seconds FROM latest
  UNION ALL SELECT model, 'model_training_seconds', model_training_seconds FROM latest
  UNION ALL SELECT model, 'total_runtime_seconds', total_runtime_seconds FROM latest),
metrics AS (SELECT unnest(['accuracy', 'weighted_f1', 'feature_extraction_seconds', 'model_training_seconds',
                           'total_runtime_seconds']) AS metric)
SELECT m.metric,
       (SELECT v FROM long WHERE model = 'hashed_lr' AND long.metric = m.metric)::DOUBLE AS hashed_lr,
       (SELECT v FROM long WHERE model = 'vocab_lr' AND long.metric = m.metric)::DOUBLE AS vocab_lr,
       (SELECT v FROM long WHERE model = 'naive_bayes' AND long.metric = m.metric)::DOUBLE AS naive_bayes
FROM metrics m"""

ALL = {
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "compare_models": COMPARE_MODELS_SQL,
}
