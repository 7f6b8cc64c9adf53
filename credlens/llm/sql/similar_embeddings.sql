WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS point FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b
      ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.point, b.point) >= 0.9
), degrees AS (
    SELECT vec_id, count(other) AS n_links
    FROM embeddings LEFT JOIN links ON one = vec_id GROUP BY vec_id
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reachable JOIN links ON one = reached
)
SELECT vec_id, n_links, min(reached) AS component_id, vec_id = min(reached) AS kept
FROM degrees JOIN reachable USING (vec_id)
GROUP BY vec_id, n_links
