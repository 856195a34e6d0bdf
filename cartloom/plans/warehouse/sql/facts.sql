-- The facts that the analyses read.
SELECT * FROM $warehouse_cleaning
