"""A small TriG 1.1 reader used inside Spark tasks to turn one message payload into quads.

The reader is a per-payload helper: Spark partitions the messages, and each task
calls :func:`parse_trig` on one payload at a time (see ``sources.decode``).  It
returns the *set* of quads of the payload in first-seen order.  Blank nodes get
labels ``_:b<n>`` numbered in document order, so they are unique within one
payload and identical when a task is retried.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin

XSD = "http://www.w3.org/2001/XMLSchema#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD_INTEGER = XSD + "integer"
XSD_DECIMAL = XSD + "decimal"
XSD_DOUBLE = XSD + "double"
XSD_BOOLEAN = XSD + "boolean"
RDF_TYPE = RDF + "type"
RDF_FIRST = RDF + "first"
RDF_REST = RDF + "rest"
RDF_NIL = RDF + "nil"


class TrigError(ValueError):
    """The payload is not a valid TriG document."""


# Character classes of the Turtle/TriG grammar, slightly simplified: word
# characters stand for PN_CHARS_U plus digits.  String and white-space loops
# are possessive, so a literal cut off by a truncated payload fails in linear
# time instead of backtracking over every way to split its text.  A token takes
# the white space and comments behind it along, and frequent kinds come first.
_SPACE = r"(?:[ \t\r\n]++|\#[^\r\n]*+)*+"
_PLX = r"(?:%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%])"
_PN_PREFIX = r"(?:[^\W\d_](?:[\w\-\u00B7.]*[\w\-\u00B7])?)?"
_PN_LOCAL = (
    r"(?:(?:[\w:]|" + _PLX + r")(?:(?:[\w\-\u00B7.:]|" + _PLX + r")*(?:[\w\-\u00B7:]|" + _PLX + r"))?)?"
)

_TOKEN = re.compile(
    r"""
    (?:(?P<pname>"""
    + _PN_PREFIX
    + ":"
    + _PN_LOCAL
    + r""")
  | (?P<punct>[{}\[\]();,]|\.(?!\d))
  | (?P<iri><(?:[^<>"{}|^`\\\x00-\x20]++|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*+>)
  | (?P<s3d>\"\"\"(?:[^"\\]++|\\.|"(?!""))*+\"\"\")
  | (?P<s3s>'''(?:[^'\\]++|\\.|'(?!''))*+''')
  | (?P<s1d>"(?:[^"\\\n\r]++|\\.)*+")
  | (?P<s1s>'(?:[^'\\\n\r]++|\\.)*+')
  | (?P<dt>\^\^)
  | (?P<at>@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*)
  | (?P<num>[+-]?(?:\d+\.\d*[eE][+-]?\d+|\.\d+[eE][+-]?\d+|\d+[eE][+-]?\d+|\d*\.\d+|\d+))
  | (?P<bnode>_:[\w](?:[\w\-\u00B7.]*[\w\-\u00B7])?)
  | (?P<word>[A-Za-z]+))"""
    + _SPACE,
    re.VERBOSE | re.DOTALL,
)
_LEADING_SPACE = re.compile(_SPACE)

_ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
_ESCAPE = re.compile(r"\\(u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|.)", re.DOTALL)
_LOCAL_ESC = re.compile(r"\\([_~.\-!$&'()*+,;=/?#@%])")


def _character(digits: str) -> str:
    """The character of a numeric escape; surrogates and numbers beyond Unicode are none."""
    code = int(digits, 16)
    if 0xD800 <= code <= 0xDFFF or code > 0x10FFFF:
        raise TrigError(f"no character has the number {digits}")
    return chr(code)


def _unescape_string(s: str) -> str:
    if "\\" not in s:
        return s

    def repl(m: re.Match) -> str:
        e = m.group(1)
        if e[0] in "uU" and len(e) > 1:
            return _character(e[1:])
        if e in _ECHAR:
            return _ECHAR[e]
        raise TrigError(f"bad escape \\{e}")

    return _ESCAPE.sub(repl, s)


def _unescape_iri(s: str) -> str:
    if "\\" not in s:
        return s

    def repl(m: re.Match) -> str:
        e = m.group(1)
        if e[0] in "uU" and len(e) > 1:
            return _character(e[1:])
        raise TrigError("bad escape in IRI")

    return _ESCAPE.sub(repl, s)


def tokenize(text: str) -> list[tuple[str, str]]:
    """Split a document into (kind, text) tokens; white space and comments are dropped."""
    out = []
    last = _LEADING_SPACE.match(text)
    match = _TOKEN.scanner(text, last.end()).match
    while m := match():
        kind = m.lastgroup
        out.append((kind, m[kind]))
        last = m
    pos = last.end()
    if pos < len(text):
        raise TrigError(f"unexpected character at offset {pos}: {text[pos:pos + 20]!r}")
    return out


class _Parser:
    def __init__(self, text: str):
        self.toks = tokenize(text)
        self.end = len(self.toks)
        self.toks += [(None, None)] * 2  # so that looking ahead needs no test for the end
        self.i = 0
        self.prefixes: dict[str, str] = {}
        self.iris: dict[str, str] = {}  # IRIs by the tokens that were read as them since the last directive
        self.base: str | None = None
        self.labels: dict[str, str] = {}
        self.nblank = 0
        self.quads: dict[tuple, None] = {}
        self.graph: str | None = None

    # -- token helpers ---------------------------------------------------
    def peek(self, k: int = 0):
        return self.toks[self.i + k]

    def next(self):
        if self.i >= self.end:
            raise TrigError("unexpected end of document")
        t = self.toks[self.i]
        self.i += 1
        return t

    def expect(self, text: str):
        kind, val = self.next()
        if kind != "punct" or val != text:
            raise TrigError(f"expected {text!r}, found {val!r}")

    def is_punct(self, text: str, k: int = 0) -> bool:
        kind, val = self.toks[self.i + k]
        return val == text and kind == "punct"

    # -- terms -------------------------------------------------------------
    def new_blank(self) -> str:
        self.nblank += 1
        return f"_:b{self.nblank}"

    def blank_label(self, label: str) -> str:
        node = self.labels.get(label)
        if node is None:
            node = self.new_blank()
            self.labels[label] = node
        return node

    def resolve(self, iri: str) -> str:
        if self.base is not None and not re.match(r"[A-Za-z][A-Za-z0-9+.\-]*:", iri):
            return urljoin(self.base, iri)
        return iri

    def iri(self, kind: str, val: str) -> str:
        if kind == "iri" or kind == "pname":
            found = self.iris.get(val)
            if found is None:
                found = self.iris[val] = self.read_iri(kind, val)
            return found
        raise TrigError(f"expected an IRI, found {val!r}")

    def read_iri(self, kind: str, val: str) -> str:
        if kind == "iri":
            return self.resolve(_unescape_iri(val[1:-1]))
        prefix, _, local = val.partition(":")
        if prefix not in self.prefixes:
            raise TrigError(f"undefined prefix {prefix!r}")
        return self.prefixes[prefix] + _LOCAL_ESC.sub(r"\1", local)

    def emit(self, s, p, o):
        self.quads[(self.graph, s, p) + o] = None

    # -- grammar -------------------------------------------------------------
    def parse(self):
        while self.i < self.end:
            self.statement()
        return list(self.quads)

    def directive(self) -> bool:
        kind, val = self.peek()
        if kind == "at" and val in ("@prefix", "@base"):
            self.next()
            self._directive_body(val[1:])
            self.expect(".")
            return True
        if kind == "word" and val.upper() in ("PREFIX", "BASE"):
            self.next()
            self._directive_body(val.lower())
            return True
        return False

    def _directive_body(self, which: str):
        self.iris.clear()
        if which == "prefix":
            kind, val = self.next()
            if kind != "pname" or not val.endswith(":"):
                raise TrigError("bad prefix name")
            kind2, iri = self.next()
            if kind2 != "iri":
                raise TrigError("prefix needs an IRI")
            self.prefixes[val[:-1]] = self.resolve(_unescape_iri(iri[1:-1]))
        else:
            kind, iri = self.next()
            if kind != "iri":
                raise TrigError("base needs an IRI")
            self.base = self.resolve(_unescape_iri(iri[1:-1]))

    def statement(self):
        if self.directive():
            return
        kind, val = self.peek()
        if kind == "word" and val.upper() == "GRAPH":
            self.next()
            name = self.label_or_subject()
            self.wrapped_graph(name)
            return
        if kind == "punct" and val == "{":
            self.wrapped_graph(None)
            return
        if kind == "punct" and val == "[":
            # A blank-node property list, or the empty node [] naming a graph.
            if self.is_punct("]", 1):
                self.next()
                self.next()
                node = self.new_blank()
                if self.is_punct("{"):
                    self.wrapped_graph(node)
                    return
                self.predicate_object_list(node)
                self.expect(".")
                return
            node = self.blank_property_list()
            if not self.is_punct("."):
                self.predicate_object_list(node)
            self.expect(".")
            return
        if kind == "punct" and val == "(":
            node = self.collection()
            self.predicate_object_list(node)
            self.expect(".")
            return
        subject = self.label_or_subject()
        if self.is_punct("{"):
            self.wrapped_graph(subject)
            return
        self.predicate_object_list(subject)
        self.expect(".")

    def label_or_subject(self) -> str:
        kind, val = self.next()
        if kind == "bnode":
            return self.blank_label(val[2:])
        return self.iri(kind, val)

    def wrapped_graph(self, name):
        if self.graph is not None:
            raise TrigError("nested graph")
        self.expect("{")
        self.graph = name
        while not self.is_punct("}"):
            self.triples()
            if self.is_punct("."):
                self.next()
            elif not self.is_punct("}"):
                raise TrigError("expected '.' or '}'")
        self.next()
        self.graph = None

    def triples(self):
        kind, val = self.peek()
        if kind == "punct" and val == "[":
            if self.is_punct("]", 1):
                self.next()
                self.next()
                self.predicate_object_list(self.new_blank())
                return
            node = self.blank_property_list()
            if not (self.is_punct(".") or self.is_punct("}")):
                self.predicate_object_list(node)
            return
        if kind == "punct" and val == "(":
            node = self.collection()
            self.predicate_object_list(node)
            return
        self.predicate_object_list(self.subject())

    def subject(self) -> str:
        kind, val = self.next()
        if kind == "bnode":
            return self.blank_label(val[2:])
        return self.iri(kind, val)

    def predicate_object_list(self, subject: str):
        while True:
            kind, val = self.next()
            pred = RDF_TYPE if (kind == "word" and val == "a") else self.iri(kind, val)
            self.object_list(subject, pred)
            if not self.is_punct(";"):
                return
            while self.is_punct(";"):
                self.next()
            kind, val = self.peek()
            if kind == "punct" and val in (".", "]", "}"):
                return

    def object_list(self, subject: str, pred: str):
        self.emit(subject, pred, self.obj())
        while self.is_punct(","):
            self.next()
            self.emit(subject, pred, self.obj())

    def blank_property_list(self) -> str:
        self.expect("[")
        node = self.new_blank()
        self.predicate_object_list(node)
        self.expect("]")
        return node

    def collection(self) -> str:
        self.expect("(")
        items = []
        while not self.is_punct(")"):
            items.append(self.obj())
        self.next()
        if not items:
            return RDF_NIL
        nodes = [self.new_blank() for _ in items]
        for j, item in enumerate(items):
            self.emit(nodes[j], RDF_FIRST, item)
            rest = nodes[j + 1] if j + 1 < len(nodes) else RDF_NIL
            self.emit(nodes[j], RDF_REST, (rest, "blank" if rest.startswith("_:") else "iri", None, None))
        return nodes[0]

    def obj(self) -> tuple:
        """Return (object, object_kind, datatype, lang)."""
        kind, val = self.peek()
        if kind == "punct" and val == "[":
            if self.is_punct("]", 1):
                self.next()
                self.next()
                return (self.new_blank(), "blank", None, None)
            return (self.blank_property_list(), "blank", None, None)
        if kind == "punct" and val == "(":
            node = self.collection()
            return (node, "iri" if node == RDF_NIL else "blank", None, None)
        self.next()
        if kind in ("iri", "pname"):
            return (self.iri(kind, val), "iri", None, None)
        if kind == "bnode":
            return (self.blank_label(val[2:]), "blank", None, None)
        if kind in ("s3d", "s3s"):
            lex = _unescape_string(val[3:-3])
            return self._literal_tail(lex)
        if kind in ("s1d", "s1s"):
            lex = _unescape_string(val[1:-1])
            return self._literal_tail(lex)
        if kind == "num":
            if "e" in val or "E" in val:
                dt = XSD_DOUBLE
            elif "." in val:
                dt = XSD_DECIMAL
            else:
                dt = XSD_INTEGER
            return (val, "literal", dt, None)
        if kind == "word" and val in ("true", "false"):
            return (val, "literal", XSD_BOOLEAN, None)
        raise TrigError(f"unexpected token {val!r}")

    def _literal_tail(self, lex: str) -> tuple:
        kind, val = self.peek()
        if kind == "at":
            self.next()
            return (lex, "literal", None, val[1:].lower())
        if kind == "dt":
            self.next()
            k2, v2 = self.next()
            return (lex, "literal", self.iri(k2, v2), None)
        return (lex, "literal", None, None)


def parse_trig(text: str) -> list[tuple]:
    """Parse a TriG document; return distinct quads (graph, s, p, o, kind, datatype, lang).

    Raises :class:`TrigError` when the document does not parse.
    """
    return _Parser(text).parse()


def parse_ntriples_line(line: str) -> tuple | None:
    """Parse one N-Triples statement; return (s, p, o, kind, datatype, lang) or None."""
    try:
        toks = tokenize(line)
        if not toks or toks[-1] != ("punct", "."):
            return None
        kind, val = toks[0]
        if kind == "iri":
            s = _unescape_iri(val[1:-1])
        elif kind == "bnode":
            s = "_:" + val[2:]
        else:
            return None
        kind, val = toks[1]
        if kind != "iri":
            return None
        pred = _unescape_iri(val[1:-1])
        rest = toks[2:-1]
        kind, val = rest[0]
        if kind == "iri" and len(rest) == 1:
            return (s, pred, _unescape_iri(val[1:-1]), "iri", None, None)
        if kind == "bnode" and len(rest) == 1:
            return (s, pred, "_:" + val[2:], "blank", None, None)
        if kind == "s1d":
            lex = _unescape_string(val[1:-1])
            if len(rest) == 1:
                return (s, pred, lex, "literal", None, None)
            if len(rest) == 2 and rest[1][0] == "at":
                return (s, pred, lex, "literal", None, rest[1][1][1:])
            if len(rest) == 3 and rest[1][0] == "dt" and rest[2][0] == "iri":
                return (s, pred, lex, "literal", _unescape_iri(rest[2][1][1:-1]), None)
        return None
    except (TrigError, IndexError):
        return None
