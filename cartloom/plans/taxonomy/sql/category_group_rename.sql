WITH renamed AS (
    SELECT group_id, group_name, coalesce(new_name, group_name) AS wanted, description
    FROM category_groups LEFT JOIN (VALUES
        (1, 'fashion_apparel'), (7, 'electronics_misc'), (8, 'gifts_household'),
        (9, 'music_homecomfort'), (10, 'personal_care_acc')
    ) curated(group_id, new_name) USING (group_id)
)
SELECT
    group_id,
    if(count(DISTINCT wanted) OVER () = count(*) OVER (), wanted, group_name) AS group_name,
    group_name AS previous_name, description
FROM renamed
