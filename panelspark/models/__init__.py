"""Mood prediction models. Both classifiers add the same probability and ``predicted`` columns."""
