-- Clipped prices standardised by the train mean and population deviation.
WITH tp AS (SELECT coalesce(a.price, 0.0) AS price FROM ad_impressions i LEFT JOIN ad_feature a USING (adgroup_id)
            WHERE i.time_stamp < 1494633600),
cap AS (SELECT quantile_cont(price, 0.99) AS cap FROM tp),
st AS (SELECT avg(least(price, cap)) AS mean, coalesce(nullif(stddev_pop(least(price, cap)), 0), 1.0) AS std FROM tp, cap)
SELECT adgroup_id, mean, std, (least(coalesce(price, 0.0), cap) - mean) / std AS price_normalized
FROM ad_feature, cap, st
