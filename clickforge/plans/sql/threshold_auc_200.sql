-- Tie-aware AUC of the 200-threshold bucket min(max(ceil(199 p) - 1, 0), 198) per model and split.
WITH b AS (SELECT model_id, split, label, least(greatest(ceil(199 * score) - 1, 0), 198) AS score
           FROM ctr_predictions WHERE score IS NOT NULL),
c AS (SELECT model_id, split, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg FROM b GROUP BY model_id, split, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id, split ORDER BY score
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT model_id, split,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc_200
FROM r GROUP BY model_id, split
