-- Stable 1000-bucket hashes md5('42|hash|value') of four ids per impression.
SELECT i.impression_id,
  ('0x' || substr(md5('42|hash|' || CAST(i."user" AS VARCHAR)), 1, 13))::BIGINT % 1000 AS user_id_hash,
  ('0x' || substr(md5('42|hash|' || CAST(i.adgroup_id AS VARCHAR)), 1, 13))::BIGINT % 1000 AS adgroup_id_hash,
  ('0x' || substr(md5('42|hash|' || CAST(coalesce(a.campaign_id, -1) AS VARCHAR)), 1, 13))::BIGINT % 1000 AS campaign_id_hash,
  ('0x' || substr(md5('42|hash|' || CAST(coalesce(a.customer, -1) AS VARCHAR)), 1, 13))::BIGINT % 1000 AS customer_id_hash
FROM ad_impressions i LEFT JOIN ad_feature a ON i.adgroup_id = a.adgroup_id
