"""Column expressions for RDF 1.1 N-Triples terms.

Everything here is built from Spark SQL functions, so parsing and
canonicalisation run inside the JVM with no Python round trip.  Patterns use
possessive quantifiers where backtracking is never needed, which keeps the
matcher linear on literals that are tens of kilobytes long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escapes for a character: \uXXXX and \UXXXXXXXX.  Surrogates count in pairs only,
# and no character lies above 10FFFF.
_HEX = "[0-9A-Fa-f]"
UCHAR = (
    rf"\\u(?![Dd][89A-Fa-f]){_HEX}{{4}}"
    rf"|\\u[Dd][89ABab]{_HEX}{{2}}\\u[Dd][C-Fc-f]{_HEX}{{2}}"
    rf"|\\U(?:0000(?![Dd][89A-Fa-f])|000[1-9A-Fa-f]|0010){_HEX}{{4}}"
)

# Absolute IRI in angle brackets: a scheme, a colon, then no space, control
# character or any of <>"{}|^`\, neither as such nor as an escape.
_NO_IRI_CHAR = r"(?!\\(?:u|U0000)00(?:[01][0-9A-Fa-f]|2[02]|3[CEce]|5[CEce]|60|7[B-Db-d]))"
IRI = r'<[A-Za-z][A-Za-z0-9+.\-]*+:(?:[^\x00-\x20<>"{}|^`\\]|' + _NO_IRI_CHAR + "(?:" + UCHAR + r"))*+>"

# Blank node label: may hold dots inside, but not at its end.
_PN_FIRST = (
    r"A-Za-z_:0-9\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2FF}\x{370}-\x{37D}\x{37F}-\x{1FFF}\x{200C}-\x{200D}"
    r"\x{2070}-\x{218F}\x{2C00}-\x{2FEF}\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
)
_PN_CHAR = _PN_FIRST + r"\-\x{B7}\x{300}-\x{36F}\x{203F}-\x{2040}"
BNODE = r"_:[" + _PN_FIRST + r"](?:[" + _PN_CHAR + r".]*[" + _PN_CHAR + r"])?"

# Literal: quoted string with escapes, then an optional language tag or datatype.
LANGTAG = r"@[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
STRING = r'"(?:[^"\\\n\r]++|\\[tbnrf"\'\\]|' + UCHAR + r')*+"'
LITERAL = STRING + r"(?:" + LANGTAG + r"|\^\^" + IRI + r")?"

# A whole valid line; groups 1, 2, 3 are subject, predicate and object.
TRIPLE_LINE = (
    r"^[ \t]*+("
    + IRI + "|" + BNODE
    + r")[ \t]*+(" + IRI
    + r")[ \t]*+(" + IRI + "|" + BNODE + "|" + LITERAL
    + r")[ \t]*+\.[ \t]*+(?:#[^\n\r]*+)?\z"
)

# Lines that carry no triple and are not errors.
BLANK_OR_COMMENT = r"(?s)^\s*+(?:#.*+)?\z"

XSD_STRING = "<http://www.w3.org/2001/XMLSchema#string>"

# Separator that cannot occur in a valid line (line feeds are excluded from
# every N-Triples token).
_SEP = "\n"


def split_triple_line(line: Column) -> Column:
    """Array [subject, predicate, object] as written; another number of elements
    when it is not a valid triple line.

    One regex pass per line: the match is rewritten to the three groups joined
    by a separator that no valid line can contain.  A line that holds the
    separator itself is kept whole.
    """
    return F.when(F.instr(line, _SEP) > 0, F.array(line)) \
        .otherwise(F.split(F.regexp_replace(line, TRIPLE_LINE, "$1\n$2\n$3"), _SEP))


def is_blank_or_comment(line: Column) -> Column:
    return line.rlike(BLANK_OR_COMMENT)


def _unescape(text: Column) -> Column:
    """Decode ECHAR and UCHAR escapes of a validated N-Triples string body.

    Runs of \\uXXXX are decoded together as UTF-16 so surrogate pairs join up;
    \\UXXXXXXXX is decoded as UTF-32.
    """
    pieces = F.regexp_extract_all(
        text, F.lit(r"(?:\\u[0-9A-Fa-f]{4})++|\\U[0-9A-Fa-f]{8}|\\.|[^\\]++"), F.lit(0)
    )

    def piece(x: Column) -> Column:
        return (
            F.when(x.startswith("\\u"),
                   F.decode(F.unhex(F.regexp_replace(x, r"\\u", "")), "UTF-16BE"))
            .when(x.startswith("\\U"), F.decode(F.unhex(F.substring(x, 3, 8)), "UTF-32"))
            .when(x == "\\t", F.lit("\t"))
            .when(x == "\\b", F.lit("\b"))
            .when(x == "\\n", F.lit("\n"))
            .when(x == "\\r", F.lit("\r"))
            .when(x == "\\f", F.lit("\f"))
            .when(x.startswith("\\"), F.substring(x, 2, 1))
            .otherwise(x)
        )

    return F.array_join(F.transform(pieces, piece), "")


def _escape(text: Column) -> Column:
    """Canonical escaping: only backslash, quote, LF and CR are escaped."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def _canonical_iri(iri: Column) -> Column:
    """IRIs keep their spelling; UCHAR escapes are decoded to characters."""
    return F.when(F.instr(iri, "\\") > 0, _unescape(iri)).otherwise(iri)


def _last_quote(raw: Column) -> Column:
    """1-based position of the quote that ends a literal's string."""
    return F.length(raw) - F.locate('"', F.reverse(raw)) + 1


def literal_text(raw: Column) -> Column:
    """The text of a valid literal: escapes decoded, without language tag or datatype."""
    body = F.substring(raw, F.lit(2), _last_quote(raw) - 2)
    return F.when(F.instr(body, "\\") > 0, _unescape(body)).otherwise(body)


def canonical_term(raw: Column) -> Column:
    """Canonical N-Triples spelling of a validated raw term.

    IRIs: ``<iri>`` with escapes decoded.  Blank nodes: unchanged.  Literals:
    escapes decoded and re-escaped canonically, language tag as written,
    datatype ``xsd:string`` dropped (RDF 1.1 makes it the plain literal).
    """
    is_literal = raw.startswith('"')
    close = _last_quote(raw)
    body = F.substring(raw, F.lit(2), close - 2)
    suffix = F.substring(raw, close + 1, F.length(raw))
    dtype = F.when(suffix.startswith("^^"), _canonical_iri(F.substring(suffix, 3, F.length(suffix))))
    canon_body = F.when(F.instr(body, "\\") > 0, _escape(_unescape(body))).otherwise(body)
    canon_suffix = (
        F.when(dtype.isNull(), suffix)
        .when(dtype == XSD_STRING, F.lit(""))
        .otherwise(F.concat(F.lit("^^"), dtype))
    )
    literal = F.concat(F.lit('"'), canon_body, F.lit('"'), canon_suffix)
    return (
        F.when(is_literal, literal)
        .when(raw.startswith("<"), _canonical_iri(raw))
        .otherwise(raw)
    )


def above_mean(score: Column, mean: Column, rel_tol: float = 1e-9) -> Column:
    """``score`` strictly above ``mean`` by more than a relative tolerance, so
    that scores equal to the mean up to rounding noise are not selected."""
    return score > mean + F.lit(rel_tol) * F.abs(mean)
