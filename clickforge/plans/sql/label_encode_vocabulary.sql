-- Dense 0-based codes of the seven compact categoricals over rows up to 2017-05-13.
WITH r AS (
  SELECT coalesce(u.cms_segid, -1) AS cms_segid, coalesce(u.final_gender_code, -1) AS final_gender_code,
         coalesce(u.age_level, -1) AS age_level, coalesce(u.pvalue_level, -1) AS pvalue_level,
         coalesce(a.cate_id, -1) AS cate_id, coalesce(a.brand, -1) AS brand
  FROM ad_impressions i LEFT JOIN user_profile u ON i."user" = u.userid LEFT JOIN ad_feature a ON i.adgroup_id = a.adgroup_id
  WHERE i.time_stamp < 1494720000),
v AS (
  SELECT DISTINCT 'cms_segid' AS feature, cms_segid AS num, CAST(cms_segid AS VARCHAR) AS txt FROM r
  UNION SELECT DISTINCT 'final_gender_code', final_gender_code, CAST(final_gender_code AS VARCHAR) FROM r
  UNION SELECT DISTINCT 'age_level', age_level, CAST(age_level AS VARCHAR) FROM r
  UNION SELECT DISTINCT 'pvalue_level', pvalue_level, CAST(pvalue_level AS VARCHAR) FROM r
  UNION SELECT DISTINCT 'cate_id', cate_id, CAST(cate_id AS VARCHAR) FROM r
  UNION SELECT DISTINCT 'brand', brand, CAST(brand AS VARCHAR) FROM r
  UNION SELECT DISTINCT 'age_gender', NULL, CAST(age_level AS VARCHAR) || '_' || CAST(final_gender_code AS VARCHAR) FROM r)
SELECT feature, txt AS value, row_number() OVER (PARTITION BY feature ORDER BY num NULLS LAST, txt COLLATE "C") - 1 AS code FROM v
