SELECT e.* FROM $extended_recommender_evaluation e JOIN $systems USING (system) WHERE standard
