-- Behaviour profile per user from actions before 2017-05-13 UTC.
SELECT "user" AS user_id, count(*) AS total_actions,
       CAST(count_if(btag = 'ipv') AS BIGINT) AS ipv_count, CAST(count_if(btag = 'cart') AS BIGINT) AS cart_count,
       CAST(count_if(btag = 'fav') AS BIGINT) AS fav_count, CAST(count_if(btag = 'buy') AS BIGINT) AS buy_count,
       count(DISTINCT cate) AS unique_cates_count, count(DISTINCT brand) AS unique_brands_count,
       greatest(max(time_stamp), 0) AS last_action_time,
       count_if(btag = 'buy') / count(*) AS buy_rate, count_if(btag = 'cart') / count(*) AS cart_rate,
       count_if(btag = 'fav') / count(*) AS fav_rate
FROM behavior_log WHERE time_stamp < 1494633600 GROUP BY "user"
