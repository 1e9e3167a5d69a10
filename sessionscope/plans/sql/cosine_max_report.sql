-- Every pattern vector's most similar issue vector (smallest number on ties) and the cosine.
WITH s AS (
    SELECT p.pattern_id, i.number,
           coalesce(CASE WHEN list_dot_product(p.embedding, p.embedding) = 0 OR list_dot_product(i.embedding, i.embedding) = 0
                         THEN 0.0 ELSE list_dot_product(p.embedding::DOUBLE[], i.embedding::DOUBLE[])
                              / (sqrt(list_dot_product(p.embedding::DOUBLE[], p.embedding::DOUBLE[]))
                                 * sqrt(list_dot_product(i.embedding::DOUBLE[], i.embedding::DOUBLE[]))) END, 0.0) AS cosine
    FROM pattern_vectors p, issue_vectors i
)
SELECT pattern_id, max(cosine) AS max_similarity, arg_min(number, (-cosine, number)) AS nearest_issue,
       max(cosine) >= 0.65 AS duplicate
FROM s GROUP BY pattern_id
