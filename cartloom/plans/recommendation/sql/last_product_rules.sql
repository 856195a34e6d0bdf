-- The rules that rec_rules applies to a user's last product.
SELECT * FROM $product_rules
