-- Impression rows without a user profile, an ad row or any behaviour.
SELECT count(*) AS impressions,
       CAST(count_if("user" NOT IN (SELECT userid FROM user_profile WHERE userid IS NOT NULL)) AS BIGINT) AS no_user,
       CAST(count_if(adgroup_id NOT IN (SELECT adgroup_id FROM ad_feature WHERE adgroup_id IS NOT NULL)) AS BIGINT) AS no_ad,
       CAST(count_if("user" NOT IN (SELECT "user" FROM behavior_log WHERE "user" IS NOT NULL)) AS BIGINT) AS no_behavior
FROM ad_impressions
