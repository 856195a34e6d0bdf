-- The evaluation in which rules, prices and segments know only the train facts.
SELECT * FROM $frozen_evaluation
