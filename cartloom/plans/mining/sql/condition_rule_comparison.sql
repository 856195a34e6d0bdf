WITH rules AS (
    SELECT
        CASE
            WHEN condition IN ('holiday', 'non_holiday') THEN 'holiday'
            WHEN condition IN ('peak', 'off_peak') THEN 'shopping_window'
            ELSE 'season'
        END AS family,
        condition, antecedent, consequent, support, confidence, lift
    FROM $measured_rules WHERE condition NOT IN ('all', 'q4', 'rest')
    UNION ALL
    SELECT 'segment', segment, query_item, recommended_item, support, confidence, lift
    FROM $segment_rule_mining
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY family, condition
        ORDER BY lift DESC, confidence DESC, support DESC, antecedent, consequent
    )::INT AS rank
    FROM rules
)
SELECT family, condition, antecedent, consequent, rank, support, confidence, lift
FROM (SELECT DISTINCT family, antecedent, consequent FROM ranked WHERE rank <= 10)
JOIN (SELECT DISTINCT family, condition FROM ranked) USING (family)
LEFT JOIN ranked USING (family, condition, antecedent, consequent)
