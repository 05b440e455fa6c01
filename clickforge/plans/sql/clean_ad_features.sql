-- Cleaned ad dimension: missing codes as -1, missing price as 0.
SELECT adgroup_id, coalesce(cate_id, -1) AS cate_id, coalesce(campaign_id, -1) AS campaign_id,
       coalesce(customer, -1) AS customer_id, coalesce(brand, -1) AS brand, coalesce(price, 0.0) AS price
FROM ad_feature
