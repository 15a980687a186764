"""Token ids of a corpus in compressed blocks (patched frame of reference, Zukowski and others, 2006).

Ids lie in the order of their documents, cut into blocks of a fixed number of ids. A block stores its
smallest id, the differences to it packed at a width that most of them fit, and a list of exceptions
for the others. Blocks are rows of a Parquet table, so any storage that Spark writes to can hold them;
beside them stands an index with the place of each document's ids.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuelens.llm import text as tx

BLOCK_IDS = 4096
#: Share of a block's ids that must fit the packed width.
PERCENTILE = 95
END_ID = 2
#: Pieces of words whose ids a Python worker remembers.
REMEMBERED = 2_000_000
#: Runs of letters that are encoded as one text.
JOINED = 1000

#: What may be parted: ASCII letters, apostrophes and other ASCII characters.
LETTER, APOSTROPHE, MARK = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x80] = MARK
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_KINDS[0x27] = APOSTROPHE


def encode_block(ids: np.ndarray) -> bytes:
    """Bytes of a block: header (least id, width, ids, exceptions), packed bits, exceptions.

    Numbers are little-endian and unsigned, of 32 bits but for the exceptions' places, which have
    16. Packed values keep the low bits of an exception; its list holds the rest.
    """
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype("<u4")
    width = max(1, int(np.percentile(rest, PERCENTILE, method="higher")).bit_length())
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, int)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    head = np.array([least, width, len(ids), len(places)], "<u4")
    return b"".join((head.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                     places.astype("<u2").tobytes(), (rest[places] >> np.uint32(width % 32)).astype("<u4").tobytes()))


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block."""
    least, width, n, outside = np.frombuffer(block, "<u4", 4).tolist()
    packed = (n * width + 7) // 8
    full = np.zeros((n, 32), np.uint8)
    full[:, :width] = np.unpackbits(np.frombuffer(block, np.uint8, packed, 16), count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(full, axis=1, bitorder="little").view("<u4").reshape(-1).copy()
    if outside:
        places = np.frombuffer(block, "<u2", outside, 16 + packed)
        rest[places] |= np.frombuffer(block, "<u4", outside, 16 + packed + 2 * outside) << np.uint32(width)
    return rest + np.uint32(least)


class WordEncoder:
    """Token ids of texts, for byte-level BPE tokenizers with word ends that ignore letter case.

    Their tokens never span white space, nor a letter and another character that follows it. A text's
    ids are then those of its pieces in turn, so each distinct piece is encoded once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        suffix, vocabulary = self._tokenizer.model.end_of_word_suffix, self._tokenizer.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        added = [re.escape(x.content.encode()) for x in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(added) or rb"(?!)", re.IGNORECASE)
        self._forget()

    def _forget(self) -> None:
        """Known pieces are ascending hashes, each with the place and number of its ids in one array."""
        self._pieces, self._begins, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.array([END_ID], np.uint32)

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes in lower case, starts and ends of the pieces, and each text's first piece.

        ASCII letters are parted from other ASCII characters, but not from an apostrophe before them,
        which may begin a contraction. A capital before a non-ASCII character keeps its case, as the
        two may compose. Where the text spells a special token, words stay whole and as they are.
        """
        starts, ends, first = tx.words(data, offsets)
        if len(data) < 2 or self._added.search(data):
            return data, starts, ends, first
        after = np.append(data[1:], np.uint8(0))
        data = np.where((after < 0x80) & (data >= 0x41) & (data <= 0x5A), data | np.uint8(0x20), data)
        kind = _KINDS[data]
        left, right = kind[:-1], kind[1:]
        cuts = np.zeros(len(data) + 1, dtype=bool)
        cuts[1:-1] = ((left == LETTER) & (right >= APOSTROPHE)) | ((left == MARK) & (right == LETTER))
        cuts[offsets] = False
        begin, end = cuts.copy(), cuts
        begin[starts], end[ends] = True, True
        starts = np.flatnonzero(begin)
        return data, starts, np.flatnonzero(end), np.searchsorted(starts, offsets)

    def _encode_new(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts, one after the other, and the number of each text's ids.

        Runs of ASCII letters are encoded together, as each ends with its only word-closing token.
        """
        plain = np.array([x.isascii() and x.isalpha() for x in texts])
        runs = [x for x, p in zip(texts, plain) if p]
        joined = self._tokenizer.encode_batch_fast(
            [" ".join(runs[k:k + JOINED]) for k in range(0, len(runs), JOINED)], add_special_tokens=False)
        other = [x.ids for x in self._tokenizer.encode_batch_fast(
            [x for x, p in zip(texts, plain) if not p], add_special_tokens=False)]
        run_ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in joined)])
        closing = np.flatnonzero(self._closes[run_ids])
        if len(closing) != len(runs):
            raise ValueError("the tokenizer does not close each run of letters with one token")
        sizes = np.zeros(len(texts), np.int64)
        sizes[plain], sizes[~plain] = np.diff(closing, prepend=-1), [len(x) for x in other]
        ids, from_run = np.zeros(sizes.sum(), np.uint32), np.repeat(plain, sizes)
        ids[from_run], ids[~from_run] = run_ids, np.fromiter(chain.from_iterable(other), np.uint32)
        return ids, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and the number of each text's ids."""
        data, offsets = tx.buffers(column)
        data, starts, ends, first = self._cut(data, offsets)
        hashes, at, piece = np.unique(tx.stretch_hashes(tx.byte_sums(data), starts, ends), return_index=True, return_inverse=True)
        if len(self._pieces) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self._pieces, hashes)
        new = np.ones(len(hashes), dtype=bool)
        old = place < len(self._pieces)
        new[old] = self._pieces[place[old]] != hashes[old]
        if new.any():
            raw = data.tobytes()
            ids, sizes = self._encode_new([raw[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            self._begins = np.insert(self._begins, place[new], len(self._ids) + np.cumsum(sizes) - sizes)
            self._sizes = np.insert(self._sizes, place[new], sizes)
            self._pieces = np.insert(self._pieces, place[new], hashes[new])
            self._ids = np.concatenate((self._ids, ids))
        place = np.searchsorted(self._pieces, hashes)
        begins, sizes = np.append(self._begins[place], 0), np.append(self._sizes[place], 1)
        piece = np.insert(piece, first[1:], len(hashes))
        lengths = sizes[piece]
        place = np.cumsum(lengths) - lengths
        out = self._ids[np.repeat(begins[piece] - place, lengths) + np.arange(lengths.sum())]
        return out, np.add.reduceat(lengths, first[:-1] + np.arange(len(first) - 1))


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; tasks of one Python worker share what it remembers."""
    return WordEncoder(path)


def write(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode all texts and write blocks and index to a new path, in ascending ``doc_id`` order.

    Parts follow each other in that order, nulls first; rows that share an id are ordered by text. A
    block has ``part``, ``block`` and ``data``; a document has ``part``, ``block`` (the one with its
    last id), ``doc_id``, ``first`` (the place of its first id in the part) and ``n_tokens``. A null or
    empty text has only its end id.
    """
    def lay_out(batches):
        from pyspark import TaskContext

        part, block, first = TaskContext.get().partitionId(), 0, 0
        encoder, held = word_encoder(tokenizer), np.zeros(0, np.uint32)

        def packed(ids: np.ndarray) -> pa.RecordBatch:
            blocks = [encode_block(ids[k:k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)]
            n, none = len(blocks), pa.nulls(len(blocks), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int32()), pa.array(range(block, block + n), pa.int64()), pa.array(blocks, pa.binary()), none, none, none], names)

        for piece in tx.slices(batches):
            ids, sizes = encoder.encode(piece.column("text"))
            ends = first + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(sizes), pa.int32()), pa.array((ends - 1) // BLOCK_IDS), pa.nulls(len(sizes), pa.binary()),
                 piece.column("doc_id"), pa.array(ends - sizes), pa.array(sizes)], names)
            first, held = int(ends[-1]), np.concatenate((held, ids))
            whole = len(held) // BLOCK_IDS
            if whole:
                yield packed(held[:whole * BLOCK_IDS])
                held, block = held[whole * BLOCK_IDS:], block + whole
        if len(held):
            yield packed(held)

    names = ["part", "block", "data", "doc_id", "first", "n_tokens"]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lay_out, "part int, block long, data binary, doc_id long, first long, n_tokens long").write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def decode(batches):
        part, begin, held, fresh = None, 0, np.zeros(0, np.uint32), []
        for batch in batches:
            rows, out = batch.to_pydict(), []
            for now, data, first, n in zip(rows["part"], rows["data"], rows["first"], rows["n_tokens"]):
                if now != part:
                    part, begin, held, fresh = now, 0, np.zeros(0, np.uint32), []
                if data is not None:
                    fresh.append(decode_block(data))
                    continue
                if fresh:
                    held, begin, fresh = np.concatenate((held[first - begin:], *fresh)), first, []
                out.append(held[first - begin:first - begin + n].astype("<u4").tobytes())
            documents = batch.filter(batch.column("data").is_null())
            yield pa.RecordBatch.from_arrays(
                [documents.column(k) for k in ("part", "doc_id", "first", "n_tokens")] + [pa.array(out, pa.binary())],
                ["part", "doc_id", "first", "n_tokens", "ids"])

    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    ordered = stored.repartition("part").sortWithinPartitions("part", "block", F.col("data").isNull(), "first")
    found = ordered.mapInArrow(decode, "part int, doc_id long, first long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids")
