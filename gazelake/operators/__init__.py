"""Reusable DataFrame operators: ordered sequences, folds, splits and statistics."""
