-- Each user's last 50 clicked ads as [ad, category, brand, price] records, right-padded with zeros, with a mask.
WITH r AS (
  SELECT i."user" AS user_id, i.time_stamp, i.impression_id,
         [CAST(i.adgroup_id AS DOUBLE), coalesce(CAST(a.cate_id AS DOUBLE), 0.0), coalesce(CAST(a.brand AS DOUBLE), 0.0),
          coalesce(a.price, 0.0)] AS rec
  FROM ad_impressions i LEFT JOIN ad_feature a ON i.adgroup_id = a.adgroup_id WHERE i.clk = 1),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time_stamp DESC, impression_id DESC) AS rn FROM r),
s AS (SELECT user_id, list(rec ORDER BY rn DESC) AS seq FROM l WHERE rn <= 50 GROUP BY user_id),
p AS (SELECT user_id, list_concat(seq, list_transform(range(50 - len(seq)), lambda x: [0.0, 0.0, 0.0, 0.0])) AS sequence,
             CAST(len(seq) AS INTEGER) AS length FROM s)
SELECT user_id, sequence, list_transform(sequence, lambda z: CASE WHEN z[1] = 0 THEN 1 ELSE 0 END) AS mask, length FROM p
