"""Readers and writers: N-Triples text, stored tables, CSV and reports."""
