-- Each train row with its user's click rate over the user's other train rows.
WITH t AS (SELECT impression_id, "user" AS user_id, clk AS label FROM ad_impressions WHERE time_stamp < 1494633600),
s AS (SELECT user_id, count(*) AS n, sum(label) AS clicks FROM t GROUP BY user_id)
SELECT impression_id, t.user_id, label, n - 1 AS user_other_count,
       CASE WHEN n > 1 THEN (clicks - label) / (n - 1) ELSE 0.0 END AS user_loo_click_rate
FROM t JOIN s USING (user_id)
