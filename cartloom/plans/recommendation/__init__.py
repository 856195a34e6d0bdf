"""Recommenders, their offline evaluation and significance tests."""
