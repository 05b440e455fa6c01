-- Impressions whose draw u('42|sample|id') is below 0.1.
SELECT impression_id, "user" AS user_id, time_stamp, adgroup_id, pid, clk AS label
FROM ad_impressions
WHERE (('0x' || substr(md5('42|sample|' || CAST(impression_id AS VARCHAR)), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 < 0.1
