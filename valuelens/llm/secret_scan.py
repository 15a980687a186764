"""Secret detection: fixed patterns, and strings that compression cannot explain.

Assignments, access keys and long hexadecimal runs are found by pattern. Near words that announce a
secret, any other long string is compressed together with the text around it, by zstandard primed
with a dictionary of common code and identifiers: a string whose bytes stay incompressible is new
information, as random keys are, and is reported too.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from valuelens.llm import text as tx

#: Fixed kinds in their order: name -> (pattern, group that holds the secret, its least length).
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Words that announce a secret, strings that can be one, and the most characters between the two.
_WORDS = re.compile(r"passw|passphrase|secret|token|credential|private|bearer|auth|pwd|key", re.I | re.A)
_LONG = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
DISTANCE = 48
_ANY = r"(?i:passw|passphrase|secret|token|credential|private|bearer|auth|pwd|key)|AKIA|[0-9a-f]{24}"

#: Code and identifiers that a string is expected to repeat when it is no secret.
CODE_WORDS = (
    "import from return class def function const var let public private static void string int bool true false null None "
    "self this new get set value name type data key id index config settings default test example http https www com org "
    "html json xml utf-8 application/json Authorization Bearer Content-Type user username password passwd secret token "
    "api_key access_token client_id client_secret environment process.env os.environ getenv localhost 127.0.0.1 "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx 0000000000000000 changeme placeholder"
)
SURROUNDING = 256
#: Least share of a string's bytes that must remain after compression.
NOVELTY = 0.75

Span = tuple[str, int, int, int]


class Novelty:
    """Measures how many bytes a string adds to its surroundings when both are compressed."""

    def __init__(self, dictionary: str = CODE_WORDS):
        data = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=9, dict_data=data, write_content_size=False).compress

    def marginal(self, text: str, start: int, end: int) -> int:
        around = (text[max(0, start - SURROUNDING):start] + text[end:end + SURROUNDING]).encode()
        return len(self._compress(around + text[start:end].encode())) - len(self._compress(around))


def _announced(text: str) -> Iterator[tuple[int, int]]:
    """Long strings after a word that announces a secret, close to it and on its line.

    Other long strings between the two do not count as distance, so all keys of a list are found.
    """
    words = [m.end() for m in _WORDS.finditer(text)]
    word, between = -1, 0
    for m in _LONG.finditer(text) if words else ():
        start, end = m.span()
        last = bisect_right(words, start) - 1
        if last > word:
            word, between = last, 0
        if word >= 0 and start - words[word] - between <= DISTANCE and text.find("\n", words[word], start) < 0:
            yield start, end
        inside = bisect_right(words, end) - 1
        if inside > word:
            word, between = inside, end - words[inside]
        else:
            between += end - start


def find(text: str, novelty: Novelty) -> list[Span]:
    """All spans of a text as (kind, start, end, start of the secret itself), by start and kind."""
    spans: list[Span] = []
    for kind, (pattern, group, least) in KINDS.items():
        for m in (_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                spans.append((kind, m.start(), m.end(), m.start(group)))
    taken = sorted((s, e) for _, s, e, _ in spans)
    for start, end in _announced(text):
        if any(c.isdigit() for c in text[start:end]) and not any(s < end and start < e for s, e in taken) \
                and novelty.marginal(text, start, end) >= NOVELTY * (end - start):
            spans.append(("novel", start, end, start))
    order = [*KINDS, "novel"]
    return sorted(spans, key=lambda x: (x[1], order.index(x[0])))


def _suspects(column: pa.Array) -> list[int]:
    """Rows that can hold a span at all; the others need no closer look."""
    return pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(column, _ANY), False)).to_pylist()


def scan(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, a count for each kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, joined by commas;
    ``base_sha256`` is the hash of that list without the novel strings. Null and empty texts have no
    spans. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    def search(batches):
        novelty, none = Novelty(), hashlib.sha256(b"").hexdigest()
        for part in tx.slices(batches):
            counts = {k: [0] * part.num_rows for k in (*KINDS, "novel")}
            listed, base = [""] * part.num_rows, [none] * part.num_rows
            for i in _suspects(part.column("text")):
                if spans := find(part.column("text")[i].as_py(), novelty):
                    for kind, *_ in spans:
                        counts[kind][i] += 1
                    listed[i] = ",".join(f"{k}:{s}:{e}" for k, s, e, _ in spans)
                    base[i] = hashlib.sha256(",".join(f"{k}:{s}:{e}" for k, s, e, _ in spans if k in KINDS).encode()).hexdigest()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in counts.values()), pa.array(base), pa.array(listed)],
                ["doc_id", *(f"n_{k}" for k in counts), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same documents with every secret replaced by a mark; ``n_chars``, if there, is renewed.

    Overlapping spans are replaced once. All other columns and rows stay as they are.
    """
    def clean(text: str, novelty: Novelty) -> str:
        out, at = [], 0
        for start, end in sorted((secret, end) for _, _, end, secret in find(text, novelty)):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join(out) + text[at:]

    def replace(batches):
        novelty = Novelty()
        for part in tx.slices(batches):
            if rows := _suspects(part.column("text")):
                texts = part.column("text").to_pylist()
                for i in rows:
                    texts[i] = clean(texts[i], novelty)
                changed = {"text": pa.array(texts, part.column("text").type)}
                if "n_chars" in part.schema.names:
                    changed["n_chars"] = pc.utf8_length(changed["text"]).cast(part.column("n_chars").type)
                part = pa.RecordBatch.from_arrays([changed.get(n, part.column(n)) for n in part.schema.names], part.schema.names)
            yield part

    return docs.mapInArrow(replace, docs.schema)
