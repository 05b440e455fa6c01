-- Per run: kept epoch (latest strict val_auc improvement) and stop epoch (5 epochs without one, last logged, or 30).
WITH h AS (SELECT DISTINCT run_id, epoch, val_auc FROM auc_history),
b AS (SELECT *, max(val_auc) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best FROM h),
i AS (SELECT *, (prev_best IS NULL OR val_auc > prev_best) AS improved FROM b),
e AS (SELECT *,
        max(CASE WHEN improved THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_epoch,
        max(CASE WHEN improved THEN val_auc END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_auc,
        max(epoch) OVER (PARTITION BY run_id) AS last_epoch, count(*) OVER (PARTITION BY run_id) AS logged FROM i),
s AS (SELECT run_id, min(epoch) AS stopped FROM e WHERE epoch - best_epoch >= 5 OR epoch = last_epoch OR epoch >= 30 GROUP BY run_id)
SELECT e.run_id, CAST(best_epoch AS INTEGER) AS best_epoch, best_auc AS best_val_auc, CAST(stopped AS INTEGER) AS stopped_epoch,
       CAST(logged AS BIGINT) AS epochs_logged
FROM e JOIN s ON e.run_id = s.run_id AND e.epoch = s.stopped
