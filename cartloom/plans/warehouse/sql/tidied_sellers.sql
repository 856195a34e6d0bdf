SELECT
    seller_id, seller_zip_code_prefix,
    regexp_replace(trim(seller_city, ' '), '\p{Cc}', '', 'g') AS seller_city,
    regexp_replace(trim(seller_state, ' '), '\p{Cc}', '', 'g') AS seller_state
FROM raw_sellers
