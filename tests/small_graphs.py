"""Small graphs in a compact spelling, and what a query shuffled."""


def iri(x):
    return f"<urn:{x}>"


def graph_rows(spec):
    """Rows from a compact spelling: 'apb' is <urn:a> <urn:p> <urn:b>."""
    return [(iri(t[0]), iri(t[1]), iri(t[2])) for t in spec.split()]


def short(row):
    return "".join(term[5] for term in row)


def shuffled_rows(df):
    """Rows that all shuffles of a collected result have written."""
    def below(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        children = node.children()
        return own + sum(below(children.apply(n)) for n in range(children.size()))

    return below(df._jdf.queryExecution().executedPlan())
