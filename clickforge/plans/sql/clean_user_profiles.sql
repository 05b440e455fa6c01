-- Cleaned user dimension: canonical id, missing attribute codes as -1.
SELECT userid AS user_id, coalesce(cms_segid, -1) AS cms_segid, coalesce(cms_group_id, -1) AS cms_group_id,
       coalesce(final_gender_code, -1) AS final_gender_code, coalesce(age_level, -1) AS age_level,
       coalesce(pvalue_level, -1) AS pvalue_level, coalesce(shopping_level, -1) AS shopping_level,
       coalesce(occupation, -1) AS occupation, coalesce(new_user_class_level, -1) AS new_user_class_level
FROM user_profile
