WITH shown AS (
  SELECT i.impression_id, i."user", i.time_stamp, i.clk, a.campaign_id, a.cate_id
  FROM (SELECT DISTINCT ON (impression_id) * FROM ad_impressions) i LEFT JOIN ad_feature a USING (adgroup_id)),
actions AS (SELECT row_number() OVER () AS n, * FROM behavior_log),
credited AS (
  SELECT arg_max({'c': s.campaign_id}, (s.time_stamp, s.impression_id)).c AS campaign_id, any_value(b.btag) AS btag
  FROM actions b JOIN shown s ON s.clk = 1 AND s."user" = b."user" AND s.cate_id = b.cate AND s.time_stamp < b.time_stamp
  GROUP BY b.n),
credits AS (SELECT campaign_id, count(*) AS actions, count(*) FILTER (btag = 'buy') AS buys FROM credited GROUP BY 1),
totals AS (SELECT campaign_id, count(*) AS impressions, sum(clk)::BIGINT AS clicks FROM shown GROUP BY 1)
SELECT t.campaign_id, impressions, clicks, clicks / impressions AS click_rate,
       coalesce(actions, 0) AS actions, coalesce(buys, 0) AS buys
FROM totals t LEFT JOIN credits c ON t.campaign_id IS NOT DISTINCT FROM c.campaign_id
