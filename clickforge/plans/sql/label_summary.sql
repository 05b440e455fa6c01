-- Rows and positive rate per day-split side and overall.
WITH s AS (SELECT CASE WHEN time_stamp < 1494633600 THEN 'train' ELSE 'test' END AS side, clk
           FROM ad_impressions WHERE time_stamp < 1494720000)
SELECT side, count(*) AS rows, CAST(sum(clk) AS BIGINT) AS positives, sum(clk) / count(*) AS positive_rate FROM s GROUP BY side
UNION ALL
SELECT 'all', count(*), CAST(sum(clk) AS BIGINT), sum(clk) / count(*) FROM s
