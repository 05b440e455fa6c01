-- Actions per user and brand, NULL brand as one group.
SELECT "user" AS user_id, brand, count(*) AS n FROM behavior_log GROUP BY "user", brand
