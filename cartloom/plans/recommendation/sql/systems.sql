FROM (VALUES
    ('Most-Popular', true), ('Category-Popular', true), ('Apriori-only', true),
    ('FP-Growth-only', true), ('CF-only', true), ('Hybrid (RRF)', true),
    ('Content-Based', false), ('Lifetime-ARM', false), ('Weighted-Blend', false),
    ('Hybrid (Lifetime)', false)
) names(system, standard)
