-- Earlier UTC days train, 2017-05-13 test, later days dropped.
SELECT impression_id, "user" AS user_id, adgroup_id, clk AS label,
       CAST(strftime(DATE '1970-01-01' + CAST(floor(time_stamp / 86400.0) AS INTEGER), '%Y%m%d') AS INTEGER) AS day,
       CASE WHEN time_stamp < 1494633600 THEN 'train' ELSE 'test' END AS split
FROM ad_impressions WHERE time_stamp < 1494720000
