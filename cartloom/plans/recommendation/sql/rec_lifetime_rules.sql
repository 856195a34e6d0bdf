-- The rule recommender with lifetime rules that were mined on the train facts.
SELECT * FROM $lists_by_lifetime_rules
