-- Negative ratio per run and epoch: x1.1 (max 10) after a fall in val_auc, x0.9 (min 1) after a rise above 2%.
WITH RECURSIVE o AS (
  SELECT run_id, epoch, val_auc, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS k
  FROM (SELECT DISTINCT run_id, epoch, val_auc FROM auc_history)),
rec AS (
  SELECT run_id, epoch, val_auc, k, CAST(4.0 AS DOUBLE) AS r FROM o WHERE k = 1
  UNION ALL
  SELECT o.run_id, o.epoch, o.val_auc, o.k,
         CASE WHEN o.val_auc < rec.val_auc THEN least(rec.r * 1.1, 10.0)
              WHEN (o.val_auc - rec.val_auc) / rec.val_auc > 0.02 THEN greatest(rec.r * 0.9, 1.0)
              ELSE rec.r END
  FROM rec JOIN o ON o.run_id = rec.run_id AND o.k = rec.k + 1)
SELECT run_id, epoch, r AS ratio, CAST(greatest(1, floor(r)) AS INTEGER) AS n FROM rec
