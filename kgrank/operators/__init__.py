"""Distributed operators: graph encoding, dense ids, matrices, ranking, extraction."""
