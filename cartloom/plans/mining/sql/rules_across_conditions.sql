WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY condition ORDER BY lift DESC, confidence DESC, antecedent, consequent
    )::INT AS rank
    FROM $measured_rules
)
SELECT
    antecedent, consequent, q4.rank AS q4_rank, q4.lift AS q4_lift, rest.rank AS rest_rank,
    rest.lift AS rest_lift
FROM (FROM ranked WHERE condition = 'q4') q4
FULL JOIN (FROM ranked WHERE condition = 'rest') rest USING (antecedent, consequent)
WHERE q4.rank <= 10 OR rest.rank <= 10
