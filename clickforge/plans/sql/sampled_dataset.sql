-- 10% impression sample (by id, before the joins) up to 2017-05-13 with filled attributes, stratified 80/20.
WITH j AS (
  SELECT i.impression_id, i."user" AS user_id, i.adgroup_id, coalesce(i.pid, '-1') AS pid, i.clk AS label,
         coalesce(u.cms_segid, -1) AS cms_segid, coalesce(u.cms_group_id, -1) AS cms_group_id, coalesce(u.final_gender_code, -1) AS final_gender_code, coalesce(u.age_level, -1) AS age_level, coalesce(u.pvalue_level, -1) AS pvalue_level, coalesce(u.shopping_level, -1) AS shopping_level, coalesce(u.occupation, -1) AS occupation, coalesce(u.new_user_class_level, -1) AS new_user_class_level,
         coalesce(a.cate_id, -1) AS cate_id, coalesce(a.campaign_id, -1) AS campaign_id,
         coalesce(a.customer, -1) AS customer_id, coalesce(a.brand, -1) AS brand, coalesce(a.price, 0.0) AS price,
         (('0x' || substr(md5('42|split|' || CAST(i.impression_id AS VARCHAR)), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u
  FROM ad_impressions i LEFT JOIN user_profile u ON i."user" = u.userid LEFT JOIN ad_feature a ON i.adgroup_id = a.adgroup_id
  WHERE i.time_stamp < 1494720000 AND (('0x' || substr(md5('42|sample|' || CAST(i.impression_id AS VARCHAR)), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 < 0.1),
c AS (SELECT label, count(*) AS nc FROM j GROUP BY label),
t AS (SELECT sum(nc) AS n, sum(nc) - (sum(nc) + 4) // 5 AS t FROM c),
q AS (SELECT label, nc, (nc * t) // n AS base, (nc * t) % n AS rem, t FROM c, t),
q2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS pos, t - sum(base) OVER () AS spare FROM q),
quota AS (SELECT label, nc - base - CASE WHEN pos <= spare THEN 1 ELSE 0 END AS test_c FROM q2),
ranked AS (SELECT j.*, row_number() OVER (PARTITION BY label ORDER BY u, impression_id, user_id NULLS FIRST, adgroup_id NULLS FIRST, pid NULLS FIRST, cms_segid NULLS FIRST, cms_group_id NULLS FIRST, final_gender_code NULLS FIRST, age_level NULLS FIRST, pvalue_level NULLS FIRST, shopping_level NULLS FIRST, occupation NULLS FIRST, new_user_class_level NULLS FIRST, cate_id NULLS FIRST, campaign_id NULLS FIRST, customer_id NULLS FIRST, brand NULLS FIRST, price NULLS FIRST) AS rk FROM j)
SELECT impression_id, user_id, adgroup_id, pid, label, cms_segid, cms_group_id, final_gender_code, age_level, pvalue_level, shopping_level, occupation, new_user_class_level, cate_id, campaign_id, customer_id, brand, price, CASE WHEN rk <= test_c THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota USING (label)
