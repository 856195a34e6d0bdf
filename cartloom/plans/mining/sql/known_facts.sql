-- The facts that rules, prices and segments may learn from.
SELECT * FROM $facts
