-- uses: model_features, complete_requests
WITH names AS (
    SELECT DISTINCT feature, position, is_text FROM request_fields
), known AS (
    SELECT DISTINCT feature, 'cat__' || feature || '_' || text AS name
    FROM model_features
    UNPIVOT (text FOR feature IN (seller_state, customer_state, product_category_name_english, payment_type))
    UNION ALL
    SELECT feature, 'num__' || feature FROM names WHERE NOT is_text
), slots AS (
    SELECT name, (row_number() OVER (ORDER BY position, name) - 1)::INT AS slot, (count(*) OVER ())::INT AS width
    FROM known JOIN names USING (feature)
), entries AS (
    SELECT request_id, 'cat__' || feature || '_' || text AS name, 1::DOUBLE AS value
    FROM complete_requests
    UNPIVOT (text FOR feature IN (seller_state, customer_state, product_category_name_english, payment_type))
    UNION ALL
    SELECT request_id, 'num__' || feature, value
    FROM complete_requests
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (
        request_id, seller_state, customer_state, product_category_name_english, payment_type, distance_source))))
    WHERE value <> 0
)
SELECT request_id, slot, name AS feature, value, width
FROM entries JOIN slots USING (name)
