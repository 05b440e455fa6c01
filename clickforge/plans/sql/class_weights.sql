-- Class weights over train days: 1 for negatives, negatives / positives for positives.
WITH c AS (SELECT count_if(clk = 0) AS neg, count_if(clk = 1) AS pos FROM ad_impressions WHERE time_stamp < 1494633600)
SELECT 0 AS label, CAST(neg AS BIGINT) AS rows, 1.0 AS weight FROM c
UNION ALL SELECT 1, CAST(pos AS BIGINT), neg / pos FROM c
