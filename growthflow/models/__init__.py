"""Scoring and clustering models trained on the event table."""
