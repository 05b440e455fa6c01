-- Up to 1000 items of half to double each clicked ad's popularity, nearest first, ties by id.
WITH p AS (SELECT DISTINCT i.adgroup_id AS item_id, coalesce(ip.popularity, 0) AS pop
           FROM ad_impressions i LEFT JOIN item_popularity ip ON i.adgroup_id = ip.item_id WHERE i.clk = 1),
c AS (SELECT p.item_id, o.item_id AS candidate_id, abs(o.popularity - p.pop) AS distance
      FROM p JOIN item_popularity o ON o.popularity >= 0.5 * p.pop AND o.popularity <= 2 * p.pop AND o.item_id <> p.item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY distance, candidate_id) AS rank FROM c)
SELECT item_id, candidate_id, CAST(distance AS BIGINT) AS distance, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 1000
