"""Market-basket mining: itemsets, association rules and rule exports for the recommenders."""
