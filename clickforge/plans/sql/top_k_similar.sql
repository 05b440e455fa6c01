-- The 1000 most similar neighbours per clicked ad, ties by ascending id.
WITH p AS (SELECT DISTINCT adgroup_id AS item_id FROM ad_impressions WHERE clk = 1),
v AS (SELECT item_id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS nrm FROM item_vectors),
pairs AS (
  SELECT a.item_id, b.item_id AS neighbor_id,
         round(list_sum(list_transform(list_zip(a.embedding, b.embedding), lambda z: z[1] * z[2])) / (a.nrm * b.nrm), 9) AS cosine
  FROM p JOIN v a ON p.item_id = a.item_id JOIN v b ON a.item_id <> b.item_id
  WHERE a.nrm > 0 AND b.nrm > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY cosine DESC, neighbor_id) AS rank FROM pairs WHERE cosine >= 0.7)
SELECT item_id, neighbor_id, cosine, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 1000
