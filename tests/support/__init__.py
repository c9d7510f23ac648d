"""Shared test helpers: result comparisons, synthetic data and a brute-force reference join."""
