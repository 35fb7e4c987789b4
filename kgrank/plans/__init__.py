"""Whole jobs: generate walk matrices, rank, filter, and the chained pipeline."""
