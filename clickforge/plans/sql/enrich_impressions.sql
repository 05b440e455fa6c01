-- Impressions with user and ad attributes (left joins).
SELECT i.impression_id, i."user" AS user_id, i.adgroup_id, i.time_stamp, i.pid, i.clk AS label,
       u.final_gender_code, u.age_level, u.pvalue_level, a.cate_id, a.brand, a.price
FROM ad_impressions i LEFT JOIN user_profile u ON i."user" = u.userid LEFT JOIN ad_feature a ON i.adgroup_id = a.adgroup_id
