"""Column functions for RDF terms."""
