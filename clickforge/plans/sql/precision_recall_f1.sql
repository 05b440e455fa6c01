-- Precision, recall and F1 at score > 0.5 per model and split.
WITH c AS (SELECT model_id, split, count_if(score > 0.5 AND label = 1) AS tp, count_if(score > 0.5) AS pp,
                  count_if(label = 1) AS ap FROM ctr_predictions WHERE score IS NOT NULL GROUP BY model_id, split),
pr AS (SELECT model_id, split, CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
              CASE WHEN ap > 0 THEN tp / ap ELSE 0.0 END AS recall FROM c)
SELECT model_id, split, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr
