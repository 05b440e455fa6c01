-- Actions per user and category, NULL category as one group.
SELECT "user" AS user_id, cate, count(*) AS n FROM behavior_log GROUP BY "user", cate
