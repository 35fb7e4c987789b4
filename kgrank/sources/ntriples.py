"""N-Triples text in and out.

Reading follows W3C RDF 1.1 N-Triples: a line holds a subject (absolute IRI
or blank node), a predicate (absolute IRI), an object (IRI, blank node or
literal) and a final dot, optionally followed by a comment.  Terms come out in
canonical spelling (see :func:`kgrank.functions.terms.canonical_term`), so
equal terms written differently become one string.  Blank-node labels are kept
as written and name one node across a whole load.

Parsing is a single regex rewrite per line inside the JVM.  Lines can come from
files (:func:`read_ntriples`) or from any DataFrame with a line column
(:func:`parse_lines`), which is how the streaming jobs reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.functions.terms import canonical_term, is_blank_or_comment, split_triple_line

VALID, SKIPPED, INVALID = "valid", "skipped", "invalid"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_status`` (valid / skipped / invalid) and ``_parts`` (raw terms)."""
    parts = split_triple_line(F.col(line_col))
    return lines.withColumn("_parts", parts).withColumn(
        "_status",
        F.when(F.size("_parts") == 3, F.lit(VALID))
        .when(is_blank_or_comment(F.col(line_col)), F.lit(SKIPPED))
        .otherwise(F.lit(INVALID)),
    )


def parse_lines(lines: DataFrame, line_col: str = "line", skip_invalid: bool = False,
                keep: list[str] | None = None) -> DataFrame:
    """Parse a DataFrame of N-Triples lines into ``(*keep, s, p, o)``.

    Blank and comment lines give nothing.  An invalid line fails the job unless
    ``skip_invalid`` is set, in which case it is dropped (see
    :func:`quarantine_invalid_lines` to keep them).  Repeated lines are kept.
    """
    keep = keep or []
    c = classify_lines(lines, line_col)
    if not skip_invalid:
        c = c.withColumn(
            "_status",
            F.when(F.col("_status") == INVALID,
                   F.raise_error(F.concat(F.lit("invalid N-Triples line: "), F.col(line_col))))
            .otherwise(F.col("_status")),
        )
    valid = c.filter(F.col("_status") == VALID)
    # A caller's filter on a term may be tested together with the status, so a missing part is null, no error.
    return valid.select(
        *keep,
        canonical_term(F.get("_parts", 0)).alias("s"),
        canonical_term(F.get("_parts", 1)).alias("p"),
        canonical_term(F.get("_parts", 2)).alias("o"),
    )


def read_ntriples(spark: SparkSession, path: str | list[str], skip_invalid: bool = False) -> DataFrame:
    """Load N-Triples files (a file, folder or glob) as ``(s, p, o)``."""
    lines = spark.read.text(path)
    return parse_lines(lines, "value", skip_invalid=skip_invalid)


def quarantine_invalid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rows of ``lines`` that are neither a valid triple nor blank or a comment,
    with every original column (for example where the line came from)."""
    c = classify_lines(lines, line_col)
    return c.filter(F.col("_status") == INVALID).drop("_parts", "_status")


def canonical_term_spellings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(raw, term)``: every distinct raw spelling of a term in the valid lines
    and its canonical spelling.  Raw spellings are deduplicated before they
    are canonicalised, so each spelling is decoded once."""
    c = classify_lines(lines, line_col).filter(F.col("_status") == VALID)
    raws = c.select(F.explode("_parts").alias("raw")).distinct()
    return raws.select("raw", canonical_term(F.col("raw")).alias("term"))


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """``(line)``: ``s p o .`` for every row, terms as stored."""
    return triples.select(F.concat_ws(" ", "s", "p", "o", F.lit(".")).alias("line"))


def write_ntriples(triples: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write one ``s p o .`` line per row as text files in ``path``.

    Fails when ``path`` exists unless ``overwrite`` is set.  Line order is not
    defined; each task writes its own file.
    """
    ntriples_lines(triples).write.mode("overwrite" if overwrite else "errorifexists").text(path)
