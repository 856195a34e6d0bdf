-- The proper case of every seller city, raw or tidied, character by character.
SELECT city, coalesce(array_to_string([
    CASE
        WHEN i > 1 AND regexp_matches(city[i - 1], '[\p{L}\p{Nd}]') THEN lower(city[i])
        ELSE upper(city[i])
    END
    FOR i IN range(1, length(city) + 1)
], ''), '') AS cased
FROM (SELECT seller_city AS city FROM raw_sellers UNION SELECT seller_city FROM $tidied_sellers)
