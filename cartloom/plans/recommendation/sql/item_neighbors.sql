SELECT
    product_id, neighbor_id,
    row_number() OVER (
        PARTITION BY product_id ORDER BY round(similarity, 9) DESC, neighbor_id
    )::INT AS rank,
    shared_users, similarity
FROM $item_similarities
QUALIFY rank <= 200
