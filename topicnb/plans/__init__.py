"""Whole jobs with storage: train, classify, evaluate, restart, merge, validate."""
