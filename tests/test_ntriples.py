"""N-Triples parsing, canonical spelling, quarantine and writing.

The Spark parser is checked line by line against a small scanner written
here from the W3C grammar, over every row of the nt_lines tables.
"""

import os

import pytest
from pyspark.sql import functions as F

from kgrank.sources import ntriples

VALID = [
    "# comment",
    "<urn:a> <urn:p> <urn:b> .",
    "_:b1 <urn:p> _:b2.",
    '<urn:a> <urn:p> "x . # y"@en-GB . # trailing comment',
    '<urn:a> <urn:p> "say \\"hi\\"\\n" .',
    '<urn:a> <urn:p> "1"^^<urn:dt:int> .',
    '<urn:a> <urn:p> "" .',
]
INVALID = [
    '"lit" <urn:p> <urn:b> .',
    "<urn:a> _:p <urn:b> .",
    "<urn:a> <urn:p> <urn:b>",
    '<urn:a> <urn:p> "open .',
    "<urn:a> <urn:p> <urn:b> <urn:g> .",
]
XSD_STRING = "<http://www.w3.org/2001/XMLSchema#string>"


# ----------------------------------------------------------------- scanner

HEX = set("0123456789abcdefABCDEF")
IRI_BANNED = set('<>"{}|^`\\') | {chr(c) for c in range(0x21)}


def _uchar(s, i):
    """Decode \\uXXXX or \\UXXXXXXXX at s[i] (a backslash); return (char, next)."""
    n = 4 if s[i + 1] == "u" else 8
    digits = s[i + 2:i + 2 + n]
    if len(digits) != n or any(c not in HEX for c in digits):
        raise ValueError("bad escape")
    code, i = int(digits, 16), i + 2 + n
    if 0xD800 <= code < 0xDC00 and n == 4 and s.startswith("\\u", i):
        low = int(s[i + 2:i + 6], 16)
        if 0xDC00 <= low < 0xE000:
            return chr(0x10000 + ((code - 0xD800) << 10) + low - 0xDC00), i + 6
    if 0xD800 <= code < 0xE000 or code > 0x10FFFF:
        raise ValueError("no character")
    return chr(code), i


def _iri(s, i):
    assert s[i] == "<"
    j, out = i + 1, []
    while j < len(s) and s[j] != ">":
        if s[j] == "\\":
            if j + 1 >= len(s) or s[j + 1] not in "uU":
                raise ValueError("bad IRI escape")
            ch, j = _uchar(s, j)
            if ch in IRI_BANNED:
                raise ValueError("bad IRI char")
            out.append(ch)
            continue
        if s[j] in IRI_BANNED:
            raise ValueError("bad IRI char")
        out.append(s[j])
        j += 1
    if j >= len(s):
        raise ValueError("open IRI")
    iri = "".join(out)
    scheme = iri.split(":", 1)[0]
    if ":" not in iri or not scheme or not scheme[0].isascii() or not scheme[0].isalpha() or \
            not all(c.isascii() and (c.isalnum() or c in "+.-") for c in scheme):
        raise ValueError("relative IRI")
    return "<" + iri + ">", j + 1


LABEL_START = [(0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x2FF), (0x370, 0x37D), (0x37F, 0x1FFF), (0x200C, 0x200D),
               (0x2070, 0x218F), (0x2C00, 0x2FEF), (0x3001, 0xD7FF), (0xF900, 0xFDCF), (0xFDF0, 0xFFFD),
               (0x10000, 0xEFFFF)]
LABEL_REST = [(0xB7, 0xB7), (0x300, 0x36F), (0x203F, 0x2040)]


def _label_char(c, first):
    if c.isascii():
        return c.isalnum() or c in "_:" or (not first and c in "-.")
    return any(a <= ord(c) <= b for a, b in LABEL_START + ([] if first else LABEL_REST))


def _bnode(s, i):
    assert s.startswith("_:", i)
    j = i + 2
    while j < len(s) and _label_char(s[j], j == i + 2):
        j += 1
    while j > i + 2 and s[j - 1] == ".":
        j -= 1
    if j == i + 2:
        raise ValueError("empty label")
    return s[i:j], j


ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _literal(s, i):
    j, out = i + 1, []
    while True:
        if j >= len(s):
            raise ValueError("open literal")
        c = s[j]
        if c == '"':
            break
        if c in "\n\r":
            raise ValueError("line break")
        if c == "\\":
            if j + 1 < len(s) and s[j + 1] in "uU":
                ch, j = _uchar(s, j)
                out.append(ch)
                continue
            if j + 1 < len(s) and s[j + 1] in ECHAR:
                out.append(ECHAR[s[j + 1]])
                j += 2
                continue
            raise ValueError("bad escape")
        out.append(c)
        j += 1
    lex = "".join(out)
    j += 1
    suffix = ""
    if s.startswith("@", j):
        k = j + 1
        while k < len(s) and (s[k].isascii() and (s[k].isalnum() or s[k] == "-")):
            k += 1
        tag = s[j + 1:k]
        parts = tag.split("-")
        if not parts[0] or not parts[0].isalpha() or any(not p for p in parts[1:]):
            raise ValueError("bad tag")
        suffix, j = "@" + tag, k
    elif s.startswith("^^", j):
        dt, j = _iri(s, j + 2)
        suffix = "" if dt == XSD_STRING else "^^" + dt
    esc = lex.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n").replace("\r", "\\r")
    return '"' + esc + '"' + suffix, j


def _skip_ws(s, i):
    while i < len(s) and s[i] in " \t":
        i += 1
    return i


def scan_line(line):
    """None for blank/comment lines, a canonical (s, p, o) or ValueError."""
    i = _skip_ws(line, 0)
    if i == len(line) or line[i] == "#":
        return None
    terms = []
    for pos in range(3):
        i = _skip_ws(line, i)
        if i >= len(line):
            raise ValueError("short line")
        c = line[i]
        if c == "<":
            t, i = _iri(line, i)
        elif c == "_" and pos != 1 and line.startswith("_:", i):
            t, i = _bnode(line, i)
        elif c == '"' and pos == 2:
            t, i = _literal(line, i)
        else:
            raise ValueError("bad term")
        terms.append(t)
    i = _skip_ws(line, i)
    if i >= len(line) or line[i] != ".":
        raise ValueError("no dot")
    i = _skip_ws(line, i + 1)
    if i < len(line) and line[i] != "#":
        raise ValueError("junk after dot")
    return tuple(terms)


def scan(line):
    try:
        return ("valid", scan_line(line)) if scan_line(line) is not None else ("skipped", None)
    except ValueError:
        return ("invalid", None)


# ----------------------------------------------------------------- tests

def lines_df(spark, lines):
    return spark.createDataFrame([(f"f{k}", k + 1, line) for k, line in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def test_fixture_lines(spark):
    df = lines_df(spark, VALID + INVALID)
    got = [tuple(r) for r in ntriples.parse_lines(df, skip_invalid=True).collect()]
    assert sorted(got) == sorted([
        ("<urn:a>", "<urn:p>", "<urn:b>"),
        ("_:b1", "<urn:p>", "_:b2"),
        ("<urn:a>", "<urn:p>", '"x . # y"@en-GB'),
        ("<urn:a>", "<urn:p>", '"say \\"hi\\"\\n"'),
        ("<urn:a>", "<urn:p>", '"1"^^<urn:dt:int>'),
        ("<urn:a>", "<urn:p>", '""'),
    ])
    bad = [r.line for r in ntriples.quarantine_invalid_lines(df).collect()]
    assert sorted(bad) == sorted(INVALID)


def test_invalid_line_fails_without_skip(spark):
    df = lines_df(spark, VALID + INVALID[:1])
    with pytest.raises(Exception, match="invalid N-Triples line"):
        ntriples.parse_lines(df).collect()


def test_term_identity(spark):
    lines = ['<urn:a> <urn:p> "A" .', '<urn:a> <urn:p> "\\u0041" .',
             f'<urn:a> <urn:p> "A"^^{XSD_STRING} .', '<urn:a> <urn:p> <urn:a> .',
             '<urn:a> <urn:p> "urn:a" .', '<urn:a> <urn:p> "urn:a"@en .']
    objects = [r.o for r in ntriples.parse_lines(lines_df(spark, lines)).collect()]
    assert objects[:3] == ['"A"', '"A"', '"A"']
    assert len(set(objects[3:])) == 3


def test_escapes_decode_to_canonical_form(spark):
    # Surrogate pair, supplementary escape, tab and quote escapes.
    lines = ['<urn:a> <urn:p> "\\uD842\\uDFB7\\U00020BB7\\t\\\'" .']
    got = ntriples.parse_lines(lines_df(spark, lines)).first().o
    assert got == '"\U00020bb7\U00020bb7\t\'"'


def test_canonical_spellings_laws(spark):
    df = lines_df(spark, VALID + [f'<urn:a> <urn:p> "A"^^{XSD_STRING} .', '<urn:\\u0041> <urn:p> "A" .'])
    pairs = {r.raw: r.term for r in ntriples.canonical_term_spellings(df).collect()}
    assert pairs[f'"A"^^{XSD_STRING}'] == '"A"'
    assert pairs["<urn:\\u0041>"] == "<urn:A>"
    canon = lines_df(spark, [f"{t} <urn:p> <urn:q> ." for t in pairs.values() if not t.startswith('"')])
    again = {r.raw: r.term for r in ntriples.canonical_term_spellings(canon).collect()}
    assert all(raw == term for raw, term in again.items())


def test_write_then_read_round_trip(spark, tmp_folder):
    triples = ntriples.parse_lines(lines_df(spark, VALID), skip_invalid=True)
    out = os.path.join(tmp_folder, "nt")
    ntriples.write_ntriples(triples, out)
    back = ntriples.read_ntriples(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, triples.collect()))
    with pytest.raises(Exception):
        ntriples.write_ntriples(triples, out)
    ntriples.write_ntriples(triples, out, overwrite=True)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_parser_matches_scanner_on_whole_table(spark, data_dir, table):
    rows = spark.read.parquet(f"{data_dir}/{table}/nt_lines.parquet").collect()
    expected_valid, expected_bad = [], []
    for r in rows:
        status, triple = scan(r.line)
        if status == "valid":
            expected_valid.append(triple)
        elif status == "invalid":
            expected_bad.append((r.file_name, r.line_no, r.line))
    lines = spark.read.parquet(f"{data_dir}/{table}/nt_lines.parquet")
    got = [tuple(r) for r in ntriples.parse_lines(lines, skip_invalid=True).collect()]
    assert sorted(got) == sorted(expected_valid)
    bad = [(r.file_name, r.line_no, r.line) for r in ntriples.quarantine_invalid_lines(lines).collect()]
    assert sorted(bad) == sorted(expected_bad)
    blank = sum(1 for r in rows if scan(r.line)[0] == "skipped")
    assert len(got) + len(bad) + blank == len(rows)


def test_lines_of_written_triples(spark):
    df = spark.createDataFrame([("<urn:a>", "<urn:p>", '"x"')], "s string, p string, o string")
    assert ntriples.ntriples_lines(df).first().line == '<urn:a> <urn:p> "x" .'


def test_long_literal_parses(spark):
    text = "word " * 8000
    line = f'<urn:a> <urn:p> "{text}" .'
    got = ntriples.parse_lines(lines_df(spark, [line])).select(F.length("o")).first()[0]
    assert got == len(text) + 2


STRICT = [
    # (line, canonical triple or None when the line is invalid)
    ('<urn:a> <urn:p> "\\uD800" .', None),
    ('<urn:a> <urn:p> "\\U00110000" .', None),
    ('<urn:a> <urn:p> "\\uD83D\\uDE00" .', ("<urn:a>", "<urn:p>", '"\U0001F600"')),
    ("<urn:a> <urn:p> <urn:b> .\r", None),
    ("<urn:a> <urn:p> <urn:b> .\u2028", None),
    ("junk\njunk\njunk", None),
    ("_:a:b <urn:p> <urn:b> .", ("_:a:b", "<urn:p>", "<urn:b>")),
    ("_:a\u00d7b <urn:p> <urn:b> .", None),
    ("<urn:a> <urn:p> <urn:\\u0020b> .", None),
    ("<urn:a> <urn:p> <urn:\\u00e9> .", ("<urn:a>", "<urn:p>", "<urn:\u00e9>")),
]


def test_strict_grammar(spark):
    df = spark.createDataFrame([(line,) for line, _ in STRICT], "line string")
    got = {tuple(r) for r in ntriples.parse_lines(df, skip_invalid=True).collect()}
    assert got == {triple for _, triple in STRICT if triple}
    bad = {r.line for r in ntriples.quarantine_invalid_lines(df).collect()}
    assert bad == {line for line, triple in STRICT if not triple}
