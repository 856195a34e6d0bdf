SELECT s.* FROM $user_scores s JOIN $systems USING (system) WHERE standard
