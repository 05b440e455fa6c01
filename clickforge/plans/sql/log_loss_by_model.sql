-- Mean binary cross-entropy with scores clipped to [1e-7, 1 - 1e-7] per model and split.
WITH p AS (SELECT model_id, split, label, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM ctr_predictions WHERE score IS NOT NULL)
SELECT model_id, split, avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS log_loss FROM p GROUP BY model_id, split
