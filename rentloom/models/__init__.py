"""Boosted-tree models: training, storage, scoring and explanation."""
