-- Ad prices capped at the interpolated 0.99 quantile of train impression prices.
WITH tp AS (SELECT coalesce(a.price, 0.0) AS price FROM ad_impressions i LEFT JOIN ad_feature a USING (adgroup_id)
            WHERE i.time_stamp < 1494633600),
cap AS (SELECT quantile_cont(price, 0.99) AS cap FROM tp)
SELECT adgroup_id, coalesce(price, 0.0) AS price, cap,
       CASE WHEN coalesce(price, 0.0) > cap THEN cap ELSE coalesce(price, 0.0) END AS price_cleaned
FROM ad_feature, cap
