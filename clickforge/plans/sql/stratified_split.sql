-- Stratified 80/20 split of impressions up to 2017-05-13 by the draw u('42|split|id').
WITH r AS (
  SELECT impression_id, "user" AS user_id, adgroup_id, clk AS label,
         (('0x' || substr(md5('42|split|' || CAST(impression_id AS VARCHAR)), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u
  FROM ad_impressions WHERE time_stamp < 1494720000),
c AS (SELECT label, count(*) AS nc FROM r GROUP BY label),
t AS (SELECT sum(nc) AS n, sum(nc) - (sum(nc) + 4) // 5 AS t FROM c),
q AS (SELECT label, nc, (nc * t) // n AS base, (nc * t) % n AS rem, t FROM c, t),
q2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS pos, t - sum(base) OVER () AS spare FROM q),
quota AS (SELECT label, nc - base - CASE WHEN pos <= spare THEN 1 ELSE 0 END AS test_c FROM q2),
ranked AS (SELECT r.*, row_number() OVER (PARTITION BY label ORDER BY u, impression_id, user_id, adgroup_id) AS rk FROM r)
SELECT impression_id, user_id, adgroup_id, label, CASE WHEN rk <= test_c THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota USING (label)
