SELECT 'Full Dataset' AS experiment, * FROM $recommender_evaluation
UNION ALL SELECT 'Multi-Item Orders Only', * FROM $multi_item_evaluation
