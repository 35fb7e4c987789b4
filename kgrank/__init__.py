"""kgrank: rank the terms and triples of an RDF graph with a damped random walk
over the triple-term graph, and extract its above-average subgraph, as Spark
DataFrame jobs."""

__version__ = "0.1.0"
