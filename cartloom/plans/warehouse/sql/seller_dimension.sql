SELECT seller_id, seller_zip_code_prefix, cased AS seller_city, upper(seller_state) AS seller_state
FROM $tidied_sellers s LEFT JOIN $proper_case_cities ON city = s.seller_city
