-- Unclipped prices scaled by the train median and interquartile range.
WITH tp AS (SELECT coalesce(a.price, 0.0) AS price FROM ad_impressions i LEFT JOIN ad_feature a USING (adgroup_id)
            WHERE i.time_stamp < 1494633600),
st AS (SELECT quantile_cont(price, 0.5) AS median,
              coalesce(nullif(quantile_cont(price, 0.75) - quantile_cont(price, 0.25), 0), 1.0) AS iqr FROM tp)
SELECT adgroup_id, median, iqr, (coalesce(price, 0.0) - median) / iqr AS price_robust FROM ad_feature, st
