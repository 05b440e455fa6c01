-- Stored popularity with clicked ads' click counts replacing their stored values.
WITH c AS (SELECT adgroup_id AS item_id, count(*) AS n FROM ad_impressions WHERE clk = 1 GROUP BY 1)
SELECT coalesce(p.item_id, c.item_id) AS item_id, CAST(coalesce(c.n, p.popularity) AS BIGINT) AS popularity
FROM item_popularity p FULL OUTER JOIN c ON p.item_id = c.item_id
