"""Equal records, shapes, implied links, pattern answers, history and releases against plain Python."""

import random
from collections import Counter
from datetime import date, datetime

import pytest

from kgrank.operators import graph, history, rank, records
from kgrank.plans.release import publish_clean_subgraph
from kgrank.session import scratch_path
from small_graphs import graph_rows, iri


def frame(spark, rows):
    return spark.createDataFrame(rows, "s string, p string, o string")


def equal_nodes(rows):
    """Splits blank nodes until no triple tells two of one class apart."""
    nodes = {t for s, _, o in rows for t in (s, o) if t.startswith("_:")}
    kind = dict.fromkeys(nodes, 0)
    while True:
        around = {n: frozenset((end, p, kind.get(other, other)) for s, p, o in rows
                               for end, node, other in (("s", s, o), ("o", o, s)) if node == n) for n in nodes}
        new = {n: (kind[n], around[n]) for n in nodes}
        numbers = {v: k for k, v in enumerate(dict.fromkeys(new.values()))}
        if len(numbers) == len(set(kind.values())):
            return {n: min(m for m in nodes if kind[m] == kind[n]) for n in nodes}
        kind = {n: numbers[new[n]] for n in nodes}


def test_same_records(spark):
    def copy(label, street, country):  # a record with an inner one
        return [(f"_:{label}", iri("address"), f"_:{label}i"), (f"_:{label}i", iri("street"), street),
                (f"_:{label}i", iri("in"), country)]

    rows = copy("m", '"1"', iri("x")) + copy("k", '"1"', iri("x")) + copy("n", '"2"', iri("x"))
    rows += [(f"_:c{a}", iri("next"), f"_:c{b}") for a, b in ((1, 2), (2, 1), (3, 3), (4, 5), (5, 6), (6, 4))]  # circles
    rows += [(f"_:l{k}", iri("then"), f"_:l{k + 1}") for k in range(6)] + [(iri("a"), iri("p"), iri("b"))]  # a chain
    rows += [("_:h", iri("has"), f"_:t{k}") for k in range(40)] + [("_:t7", iri("is"), '"odd"'), ("_:é", iri("p"), "_:é")]
    rng = random.Random(2)
    rows += [(f"_:r{rng.randrange(12)}", iri(rng.choice("pq")), f"_:r{rng.randrange(12)}") for _ in range(14)]
    path = scratch_path(spark, "names")
    merged = records.merge_records(frame(spark, rows + rows[:5]), path)
    names = {r.node: r.name for r in spark.read.parquet(path).collect()}
    assert names == equal_nodes(rows)
    assert names["_:m"] == "_:k" and names["_:n"] == "_:n" and names["_:c5"] == "_:c1"
    got = [tuple(r) for r in merged.collect()]
    assert sorted(got) == sorted({(names.get(s, s), p, names.get(o, o)) for s, p, o in rows})


def test_graphs_without_blank_nodes_or_rows(spark):
    for rows in ([], graph_rows("apb")):
        assert records.same_records(frame(spark, rows), scratch_path(spark, "names")).collect() == []
        assert len(records.record_shapes(frame(spark, rows)).collect()) == len(rows)


def test_score_history(spark):
    triples = graph_rows("apb bqc cqd dqa")
    times = [None, datetime(2026, 1, 31, 23, 59), datetime(2026, 3, 1), datetime(2026, 3, 2)]
    again = [(*triples[1], datetime(2026, 3, 9)), (*triples[0], datetime(2026, 5, 1))]
    rows = spark.createDataFrame([(*t, at) for t, at in zip(triples, times, strict=True)] + again,
                                 "s string, p string, o string, arrived_at timestamp")
    got = {(r.month, r.term): r for r in history.score_history(rows).collect()}
    before = {}
    for month, count in ((date(2026, 1, 1), 2), (date(2026, 3, 1), 4), (date(2026, 5, 1), 4)):
        built = graph.build_walk_graph(frame(spark, triples[:count]), scratch_path(spark, "graph"))
        scores = {r.term: r.score for r in rank.rank_graph(built).term_scores().collect()}
        own = {t: r for (m, t), r in got.items() if m == month}
        assert {t: r.score for t, r in own.items()} == pytest.approx(scores)
        mean = sum(scores.values()) / len(scores)
        assert {t: r.relative for t, r in own.items()} == pytest.approx({t: s / mean for t, s in scores.items()})
        assert {t: r.previous for t, r in own.items()} == {t: before.get(t) for t in own}
        before = {t: r.relative for t, r in own.items()}
    assert len(got) == 5 + 6 + 6
    assert history.score_history(rows.filter("arrived_at is null")).collect() == []


def test_release(spark):
    def line(text, number, day, file="f"):
        return (file, number, datetime(2026, 1, day) if day else None, text)

    lines = [line("<urn:a> <urn:p> <urn:old> .", 1, None), line("<urn:a> <urn:p> <urn:b> .", 1, 3),
             line("<urn:a> <urn:p> <urn:b> .", 2, 3), line("<urn:b> <urn:same> <urn:c> .", 3, 3), line("broken", 4, 5),
             line("<urn:b> <urn:p> <urn:gone> .", 4, 4), line("# note", 5, 1)]
    lines += [line(f"<urn:x{k}> <urn:q> <urn:hub> .", k, 2, "g") for k in range(6)] + [line("<urn:x0> <urn:q> <urn:hub> .", 0, 2, "g")]
    table = spark.createDataFrame(lines, "file_name string, line_no long, arrived_at timestamp, line string")
    out = scratch_path(spark, "release")
    kept = {(r.s, r.p, r.o): r.score for r in publish_clean_subgraph(table, out, iri("same")).collect()}
    merged = [(iri("a"), iri("p"), iri("c"))] + [(iri(f"x{k}"), iri("q"), iri("hub")) for k in range(6)]
    ranking = rank.rank_graph(graph.build_walk_graph(frame(spark, merged), scratch_path(spark, "graph")))
    scores = {(r.s, r.p, r.o): r.score for r in ranking.triple_term_scores().collect()}
    mean = sum(scores.values()) / len(scores)
    assert kept == pytest.approx({t: s for t, s in scores.items() if s > mean * (1 + 1e-9)})
    read = spark.read
    assert Counter(r.value for r in read.text(f"{out}/triples").collect()) == Counter(" ".join(t) + " ." for t in kept)
    assert [(r.file_name, r.line_no, r.line) for r in read.parquet(f"{out}/quarantine").collect()] == [("f", 4, "broken")]
    assert {r.term: r.name for r in read.parquet(f"{out}/names").collect()} == {iri("b"): iri("c"), iri("c"): iri("c")}
    assert read.parquet(f"{out}/triple_scores").count() == 7 and read.parquet(f"{out}/term_scores").count() == 11
    with pytest.raises(FileExistsError):
        publish_clean_subgraph(table, out, iri("same"))
    assert publish_clean_subgraph(table.limit(0), out, iri("same"), overwrite=True).collect() == []
