-- Exact tie-aware ROC AUC per model and split; NULL scores ignored.
WITH c AS (SELECT model_id, split, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
                  sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
           FROM ctr_predictions WHERE score IS NOT NULL GROUP BY model_id, split, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id, split ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT model_id, split, CAST(sum(pos + neg) AS BIGINT) AS rows, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY model_id, split
