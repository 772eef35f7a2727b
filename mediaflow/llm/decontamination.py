"""Finding and removing benchmark passages in training text with a generalised suffix automaton."""

from __future__ import annotations

import pickle
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaflow.llm.storage import new_folder, open_file, open_new
from mediaflow.llm.words import plain_words, text_bytes
from mediaflow.shipping import ship_package

# As plain_words splits, with positions.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """All runs of words of some texts, with the items behind each window of ``window`` words.

    States are stored in flat lists: ``moves`` (word to state), ``link`` (state of the
    longest shorter suffix) and ``longest`` (words of the longest run).
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        self.items_of: dict[tuple[int, ...], set[str]] = {}
        for item_id, words in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            state = 0
            for word in ids:
                state = self._extend(state, word)
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                self.items_of.setdefault(tuple(ids[at:at + window]), set()).add(item_id)
        # Lengths below the full window that whole short items have.
        self.short = sorted({len(w) for w in self.items_of if len(w) < window})
        self.least = min([window, *self.short])

    def _state(self, moves: dict[int, int], link: int, longest: int) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.moves) - 1

    def _split(self, parent: int, word: int, child: int) -> int:
        """A copy of ``child`` for the runs that reach it from ``parent`` and shorter suffixes."""
        copy = self._state(dict(self.moves[child]), self.link[child], self.longest[parent] + 1)
        self.link[child] = copy
        while parent >= 0 and self.moves[parent].get(word) == child:
            self.moves[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.moves[last].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            child = self.moves[last][word]
            self.link[new] = child if self.longest[child] == self.longest[last] + 1 else self._split(last, word, child)
        return new

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and the items that have such windows."""
        hit, found = np.zeros(len(words), bool), set()
        ids = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.int64, len(words))
        # Only runs of words that the items have can hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids > 0, [0]))))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.least
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            run = ids[start:end].tolist()
            state = length = 0
            for at, word in enumerate(run, 1):
                while word not in self.moves[state]:
                    state = self.link[state]
                    length = self.longest[state]
                state, length = self.moves[state][word], length + 1
                if length < self.least:
                    continue
                for size in (*self.short, self.window):
                    if size <= length and (items := self.items_of.get(tuple(run[at - size:at]))):
                        hit[start + at - size:start + at] = True
                        found |= items
        return hit, found


def written_automata(benchmark: DataFrame, window: int, id_col: str, text_col: str, max_bytes: int) -> list[str]:
    """Files with one automaton for each share of about ``max_bytes`` of item text, built by the tasks that hold the items."""
    folder = new_folder(benchmark.sparkSession, "benchmark-automata")
    items = benchmark.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), text_bytes(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(item_id.as_py(), words) for batch in batches for item_id, text in zip(batch["id"], batch["text"])
               if (words := plain_words(text.as_py()))]
        if own:
            path = f"{folder}/{uuid.uuid4().hex}"
            with open_new(path) as out:
                out.write(pickle.dumps(ItemAutomaton(own, window)))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return [r.path for r in items.repartition(size // max_bytes + 1).mapInArrow(build, "path string").collect()]


@lru_cache(maxsize=1)
def _automaton(path: str) -> ItemAutomaton:
    with open_file(path) as file:
        return pickle.loads(file.read())


def hits(texts: list[bytes], automata: list[str]) -> list[tuple[np.ndarray, set[str]]]:
    """For each text what all automata find together; one automaton is in memory at a time."""
    words = [plain_words(t) for t in texts]
    out = [(np.zeros(len(w), bool), set()) for w in words]
    for path in automata:
        automaton = _automaton(path)
        for own, (hit, items) in zip(words, out):
            more, found = automaton.find(own)
            hit |= more
            items |= found
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", max_bytes: int = 3_000_000) -> DataFrame:
    """How much of each document repeats benchmark items.

    A window is ``window`` consecutive words of an item, or the whole of an item with
    fewer.  Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Null texts have no words; items without an id or words are ignored.  Repeated rows
    and null document ids are scanned like others; other columns are ignored.

    Benchmarks of more than ``max_bytes`` of text make several automata, and tasks hold one
    at a time.  Returns ``id``, ``n_words``, ``n_hit`` (words in any window) and
    ``items`` (sorted ids, as strings, of the items with occurring windows).
    """
    ship_package(docs.sparkSession)
    automata = written_automata(benchmark, window, item_id_col, item_text_col, max_bytes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(hit), int(hit.sum()), sorted(found)) for hit, found in hits(batch["text"].to_pylist(), automata)]
            n_words, n_hit, items = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string()))],
                ["id", "n_words", "n_hit", "items"])

    keyed = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    return keyed.mapInArrow(
        scan, f"id {keyed.schema['id'].dataType.simpleString()}, n_words long, n_hit long, items array<string>")


def without_hits(text: bytes, hit: np.ndarray, min_span: int) -> bytes:
    """The text without the runs of at least ``min_span`` hit words, each cut from its first to its last letter."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    spans = [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= min_span]
    if not spans:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, min_span: int = 10, max_coverage: float = 0.8,
                   text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                   max_bytes: int = 3_000_000) -> DataFrame:
    """The documents without benchmark passages, with all their columns.

    Spans of at least ``min_span`` words that repeat benchmark windows are removed from
    the text.  Whole short items are spans of their own length, so they go only if
    ``min_span`` allows.  A document goes altogether if such windows cover more than
    ``max_coverage`` of its words.  Rows without hits, null texts included, stay as they are.
    """
    ship_package(docs.sparkSession)
    automata = written_automata(benchmark, window, item_id_col, item_text_col, max_bytes)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            old = batch[text_col].to_pylist()
            texts, keep = [], []
            for text, (hit, _) in zip(old, hits([(t or "").encode() for t in old], automata)):
                keep.append(not hit.any() or hit.mean() <= max_coverage)
                texts.append(without_hits(text.encode(), hit, min_span).decode() if hit.any() else text)
            yield batch.set_column(at, text_col, pa.array(texts, batch.schema.field(at).type)).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
