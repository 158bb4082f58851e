"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text starts as single characters.  An agenda of adjacent symbol pairs, ordered by the score of the piece
they would form and then by position, decides which pair merges next.  No piece holds a blank after another
character, so merges never cross the start of a word: the distinct words of many texts are merged side by side,
one agenda step for each of them per round.  Every distinct word is checked against the
sentencepiece library within its Arrow batch, and decoding uses the library.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A

BLANK = "▁"
#: Text whose words are made distinct together.
SLICE_BYTES = 1 << 20
#: Symbols from here on are characters that are no piece themselves.
_LOOSE = 1 << 21
_NEVER = np.int64(1 << 62)


class Merges(NamedTuple):
    """A hash table of symbol pairs with the piece each forms and its place in the order of merges."""

    char_symbol: np.ndarray
    pairs: np.ndarray
    piece: np.ndarray
    place: np.ndarray
    byte_piece: np.ndarray


def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def merges(model: bytes) -> Merges:
    """The merge table of a BPE model; other kinds of vocabularies raise ``ValueError``."""
    sp = processor(model)
    size = sp.get_piece_size()
    plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    ids = {sp.id_to_piece(i): i for i in plain}
    byte_piece = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
    if any(sp.is_unused(i) for i in plain) or not all(sp.is_byte(int(i)) for i in byte_piece) or sp.normalize("a") != BLANK + "a":
        raise ValueError("only vocabularies with byte pieces, a blank before the text and no unused pieces are supported")
    if any(BLANK in p.lstrip(BLANK) for p in ids):
        raise ValueError("a piece holds a blank after another character")
    char_symbol = np.arange(_LOOSE, _LOOSE + 0x110000, dtype=np.int64)
    for p, i in ids.items():
        if len(p) == 1:
            char_symbol[ord(p)] = i
    symbol = lambda p: ids.get(p, int(char_symbol[ord(p)]) if len(p) == 1 else None)
    places = {s: k for k, s in enumerate(sorted({sp.get_score(i) for i in plain}, reverse=True))}
    rows = sorted(((symbol(p[:k]) << 22) | symbol(p[k:]), i, places[sp.get_score(i)]) for p, i in ids.items() for k in range(1, len(p))
                  if symbol(p[:k]) is not None and symbol(p[k:]) is not None)
    slots = 1 << max(len(rows) * 8, 2).bit_length()
    pairs, piece, place = np.full(slots, -1, np.int64), np.zeros(slots, np.int64), np.full(slots, _NEVER)
    for key, formed, order in rows:
        at = int(_slot(np.array([key]), slots)[0])
        while pairs[at] >= 0:
            at = (at + 1) % slots
        pairs[at], piece[at], place[at] = key, formed, order << 32
    return Merges(char_symbol, pairs, piece, place, byte_piece)


def _slot(key: np.ndarray, slots: int) -> np.ndarray:
    return ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - slots.bit_length())).view(np.int64)


def _agenda(table: Merges, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in the order of merges (``_NEVER`` if the pair forms no piece) and the piece formed."""
    key = (left << 22) | right
    at = _slot(key, len(table.pairs))
    there = table.pairs[at]
    while len(other := np.flatnonzero((there != key) & (there >= 0))):
        at[other] = (at[other] + 1) % len(table.pairs)
        there[other] = table.pairs[at[other]]
    return table.place[at], table.piece[at]


def merge_words(found: list[str], table: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, one after another, and how many each word has."""
    symbols = table.char_symbol[np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    word = np.repeat(np.arange(len(found)), lengths)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    best, piece = _agenda(table, symbols, np.append(symbols[1:], 0))
    best[np.append(word[1:] != word[:-1], True)[:len(best)]] = _NEVER
    while len(symbols):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        size = np.diff(np.append(first, len(symbols)))
        position = np.arange(len(symbols))
        top = np.minimum.reduceat(best + position, first)  # by score, then leftmost
        live = top < _NEVER
        at = (top[live] & 0xFFFFFFFF).astype(np.int64)
        if not live.all():
            over = np.repeat(~live, size)
            done.append((symbols[over], word[over]))
        symbols[at] = piece[at]
        keep = np.repeat(live, size)
        keep[at + 1] = False
        moved = np.cumsum(keep) - 1
        at = moved[at]
        symbols, word, best, piece = symbols[keep], word[keep], best[keep], piece[keep]
        for i in (at, at[at > 0] - 1):  # the pairs that the new symbol is part of
            after = np.minimum(i + 1, len(symbols) - 1)
            best[i], piece[i] = _agenda(table, symbols[i], symbols[after])
            best[i[(word[i] != word[after]) | (i == after)]] = _NEVER
    if not done:
        return np.zeros(0, np.int64), np.zeros(len(found), np.int64)
    ids, word = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    return _spell_loose(ids[order], word[order], table, len(found))


def _spell_loose(ids: np.ndarray, word: np.ndarray, table: Merges, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
    loose = np.flatnonzero(ids >= _LOOSE)
    if len(loose):
        spelled = [table.byte_piece[list(chr(c).encode())] for c in (ids[loose] - _LOOSE).tolist()]
        times = np.ones(len(ids), np.int64)
        times[loose] = [len(s) for s in spelled]
        start = np.cumsum(times) - times
        ids, word = np.repeat(ids, times), np.repeat(word, times)
        ids[np.concatenate([np.arange(a, a + len(s)) for a, s in zip(start[loose], spelled, strict=True)])] = np.concatenate(spelled)
    return ids, np.bincount(word, minlength=n_words)


def _split(t: A.Texts) -> tuple[A.Words, np.ndarray, np.ndarray]:
    """Words with the blanks before them, less one: every word has a blank ahead, the first an implied one.

    Also returns the first occurrence of every distinct word and, for each word, which distinct one it is."""
    blank = np.concatenate([t.data == 0x20, [False]])
    opens = blank[:-1] & ~np.concatenate([[False], blank[:-2]]) if len(t.data) else np.zeros(0, bool)
    opens[t.offsets[:-1][t.offsets[1:] > t.offsets[:-1]]] = True
    start = np.flatnonzero(opens)
    text = np.searchsorted(t.offsets, start, side="right") - 1
    end = np.append(start[1:], len(t.data))
    start = start + (start != t.offsets[text])
    _, first, which = np.unique(A.range_hash(A.prefix_hash(t.data), start, end), return_index=True, return_inverse=True)
    return A.Words(start, end, text), first, which


def encode(column: pa.Array, table: Merges, sp: sentencepiece.SentencePieceProcessor) -> tuple[list[np.ndarray], np.ndarray]:
    """Piece ids of every text, and how many of its words the library spelled differently (its ids are used then)."""
    t = A.texts(pc.replace_substring(column, BLANK, " "))
    words, first, which = _split(t)
    raw = t.data.tobytes()
    found = [raw[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
    ids, count = merge_words([BLANK + w.replace(" ", BLANK) for w in found], table)
    library = sp.encode(found, num_threads=1) if found else []
    if "" in found:  # a blank at a text's end; to the library an empty text, which has no ids
        alone = found.index("")
        library[alone] = ids[count[:alone].sum():][:count[alone]].tolist()
    lib_count = np.fromiter(map(len, library), np.int64, len(found))
    lib_ids = np.fromiter(itertools.chain.from_iterable(library), np.int64, int(lib_count.sum()))
    differs = np.zeros(len(found), bool)
    if not (np.array_equal(count, lib_count) and np.array_equal(ids, lib_ids)):
        ends = np.cumsum(count)
        differs[:] = [ids[e - c:e].tolist() != x for e, c, x in zip(ends, count, library, strict=True)]
        ids, count = lib_ids, lib_count
    n = count[which]
    flat = ids[np.repeat((np.cumsum(count) - count)[which] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    per_text = np.bincount(words.text, n, len(column)).astype(np.int64)
    return np.split(flat, np.cumsum(per_text)[:-1]), np.bincount(words.text, differs[which], len(column)).astype(np.int64)


def encode_documents(docs: DataFrame, model: bytes, keep_ids: bool = True) -> DataFrame:
    """``doc_id``, ``ids`` (if kept), ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``n_corrected`` per document.

    Whole texts are encoded without begin or end ids; a null text is an empty one and has no ids.  ``n_corrected``
    counts words on which this module and the library disagreed."""
    table = merges(model)
    shared = docs.sparkSession.sparkContext.broadcast((model, table))  # of the vocabulary's size
    fields = "doc_id long, " + "ids array<int>, " * keep_ids + "n_tokens long, ids_sha256 string, decoded_sha256 string, n_corrected long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        sp = processor(model)
        names = [str(i) for i in range(sp.get_piece_size())]
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        for whole in A.slices(batches, max_bytes=SLICE_BYTES):
            column = whole.column("text")
            ids, corrected = encode(column.fill_null("") if column.null_count else column, table, sp)
            at = 0
            for part in A.slices([whole], max_bytes=1 << 18):  # lists of numbers take far more memory than arrays
                some = [x.tolist() for x in ids[at:at + part.num_rows]]
                out = {"doc_id": part.column("doc_id")} | ({"ids": pa.array(some, pa.list_(pa.int32()))} if keep_ids else {})
                yield pa.RecordBatch.from_pydict(out | {
                    "n_tokens": pa.array(map(len, some), pa.int64()),
                    "ids_sha256": pa.array([digest(",".join(map(names.__getitem__, x))) for x in some], pa.string()),
                    "decoded_sha256": pa.array([digest(x) for x in sp.decode(some, num_threads=1)], pa.string()),
                    "n_corrected": corrected[at:at + part.num_rows]})
                at += part.num_rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, fields)
