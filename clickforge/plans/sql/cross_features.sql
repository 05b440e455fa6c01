-- Age-gender and category-brand crosses per enriched impression, NULL codes as -1.
SELECT i.impression_id, i."user" AS user_id, i.adgroup_id,
       CAST(coalesce(u.age_level, -1) AS VARCHAR) || '_' || CAST(coalesce(u.final_gender_code, -1) AS VARCHAR) AS age_gender,
       CAST(coalesce(a.cate_id, -1) AS VARCHAR) || '_' || CAST(coalesce(a.brand, -1) AS VARCHAR) AS cate_brand
FROM ad_impressions i LEFT JOIN user_profile u ON i."user" = u.userid LEFT JOIN ad_feature a ON i.adgroup_id = a.adgroup_id
