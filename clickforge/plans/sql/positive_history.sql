-- Distinct clicked (user, ad) pairs with their clicked rows.
SELECT "user" AS user_id, adgroup_id AS item_id, count(*) AS clicks FROM ad_impressions WHERE clk = 1 GROUP BY 1, 2
