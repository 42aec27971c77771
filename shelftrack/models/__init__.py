"""Estimation and clustering models trained on the catalog, listings and history."""
