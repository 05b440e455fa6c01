-- Canonical impressions with the UTC day as yyyyMMdd.
SELECT impression_id, "user" AS user_id, time_stamp, adgroup_id, pid, clk AS label,
       CAST(strftime(DATE '1970-01-01' + CAST(floor(time_stamp / 86400.0) AS INTEGER), '%Y%m%d') AS INTEGER) AS day
FROM ad_impressions
