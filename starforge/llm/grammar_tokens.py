"""Token ids in Re-Pair compressed blocks.

Documents are tokenized in ascending id order and packed into blocks. In each block, frequent
adjacent pairs of symbols are replaced by new symbols (nonterminals), again and again: the Re-Pair
grammar. A block keeps its rules, the expansion length of each, and the remaining symbols, so any
range of token positions can be decoded without expanding the rest.

The files are Parquet, one row for each block:

- block: ascending with document id; n_tokens: ids in the block
- doc_ids, doc_ends: the documents (int64) and the token position after each one's last id (int64)
- base: the first nonterminal; rules: pairs of symbols (uint32), rule r defines ``base + r``
- lengths: expansion length of each rule (uint32)
- symbols: the compressed sequence, little-endian, ``width`` bytes each

Null texts count as empty. Rows that share an id stay separate documents, next to each other.
A null id is stored as the smallest long and comes first. Blocks hold whole documents: one closes
as soon as it holds ``block_tokens`` ids, so a very long text has a block of its own.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm.texts import Memo, slices

BLOCK_TOKENS = 1 << 20
NULL_ID = -(1 << 63)
BLOCK_SCHEMA = (
    "block bigint, n_tokens bigint, doc_ids binary, doc_ends binary, base bigint, rules binary, "
    "lengths binary, width int, symbols binary"
)
_TABLE_BITS = 20


def _common_words(cut: Callable[[str], list[str]], added: list[str]) -> tuple[re.Pattern, dict[int, str]] | None:
    """A pattern for letters with marks after them, and the form in which a piece holds each letter.

    Normalizing and splitting take longer than the merges, and most words need neither: their letters
    are one piece and the marks another. Which characters are such letters and marks is found by trying
    them. Letters from U+0300 on can change with their neighbours and are left to the tokenizer.
    """
    forms = {}
    for c in map(chr, range(33, 0x300)):
        found = cut(f"a{c}a")
        if c.isalpha() and len(found) == 1 and found[0][0] == found[0][-1] == "a":
            forms[ord(c)] = found[0][1:-1]
    marks = "".join(m for m in string.punctuation if cut(f"a{m}") == ["a", m] and not any(m in name for name in added))
    if not forms or not marks or cut("a" + marks) != ["a", marks] or any(name.isalpha() for name in added):
        return None
    return re.compile(f"([{''.join(map(chr, forms))}]+)([{re.escape(marks)}]*)"), forms


@lru_cache(maxsize=2)
def token_memo(path: str) -> tuple[Memo, bool]:
    """Ids (as uint32 bytes) by piece of text, and whether texts may be cut at white space first.

    Some vocabularies drop white space and never join across it; for those, a text's ids are the
    ids of its words one after the other, and each distinct word is encoded only once.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    normalizer, splitter, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
    names = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    added = re.compile("|".join(map(re.escape, names)) or "(?!)")

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    pieces = Memo(lambda piece: packed([t.id for t in model.tokenize(piece)]), 200_000)

    def cut(text: str) -> list[str]:
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return [p for p, _ in splitter.pre_tokenize_str(text)] if text else []

    common = _common_words(cut, names) if splitter is not None else None

    def encoded(piece: bytes) -> bytes:
        text = piece.decode()
        if common and (found := common[0].fullmatch(text)):
            word, marks = found.groups()
            word = pieces[word.translate(common[1])]
            return word + pieces[marks] if marks else word
        if splitter is None or added.search(text):
            return packed(tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join([pieces[p] for p in cut(text)])

    words = encoded(b" a\n\tb ") == encoded(b"a") + encoded(b"b") and not encoded(b" \t\n\r\x0b\x0c")
    return Memo(encoded, 800_000 if words else 1), words


def encode(texts: list[bytes], path: str, end_id: int) -> list[bytes]:
    """Token ids of each text followed by ``end_id``, as little-endian uint32 bytes."""
    memo, words = token_memo(path)
    end = np.array([end_id], "<u4").tobytes()
    if words:
        return [b"".join(map(memo.__getitem__, t.split())) + end for t in texts]
    return [memo[t] + end for t in texts]


def compress(ids: np.ndarray, rounds: int = 12, max_rules: int = 16_000, min_count: int = 16) -> tuple[int, np.ndarray, np.ndarray]:
    """(base, rules, symbols): replace frequent pairs until none occurs ``min_count`` times.

    A round counts all adjacent pairs and replaces the most frequent ones together; where two
    chosen pairs overlap, the more frequent one wins and the other waits for the next round.
    """
    symbols = ids.astype(np.uint32)
    base = int(symbols.max()) + 1 if len(symbols) else 0
    rules = np.zeros((0, 2), np.uint32)
    for _ in range(rounds):
        room = min(max_rules - len(rules), max_rules // 4)
        if room <= 0 or len(symbols) < 2:
            break
        small = base + len(rules) <= 1 << 16
        pairs = symbols[:-1] << np.uint32(16) | symbols[1:] if small else symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(starts, len(ordered)))
        frequent = np.flatnonzero(counts >= min_count)
        if not len(frequent):
            break
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")][:room]
        chosen = ordered[starts[frequent]]  # most frequent first
        # A table from hashed pair to its rank; of pairs that collide, the most frequent stays.
        slot = _slots(chosen)
        rank = np.full(1 << _TABLE_BITS, len(chosen), np.uint16)
        rank[slot[::-1]] = np.arange(len(chosen), dtype=np.uint16)[::-1]
        at = rank[_slots(pairs)]
        where = np.flatnonzero(at < len(chosen))
        where = where[chosen[at[where]] == pairs[where]]
        at = at[where].astype(np.int64)
        # Only neighbouring places compete. In a run of one repeated pair, every second one is taken.
        beside = np.diff(where) == 1
        again = np.concatenate([[False], beside & (at[1:] == at[:-1])])
        place = np.arange(len(at))
        ok = (place - np.maximum.accumulate(np.where(again, 0, place))) % 2 == 0
        ok[1:] &= ~(beside & (at[:-1] < at[1:]))
        ok[:-1] &= ~(beside & (at[1:] < at[:-1]))
        where, at = where[ok], at[ok]
        if not len(where):
            break
        used, new = np.unique(at, return_inverse=True)
        first = base + len(rules)
        left, right = symbols[where], symbols[where + 1]
        made = np.zeros((len(used), 2), np.uint32)
        made[new, 0], made[new, 1] = left, right
        rules = np.concatenate([rules, made])
        symbols[where] = (first + new).astype(np.uint32)
        keep = np.ones(len(symbols), bool)
        keep[where + 1] = False
        symbols = symbols[keep]
    return base, rules, symbols


def _slots(pairs: np.ndarray) -> np.ndarray:
    if pairs.dtype == np.uint32:
        return pairs * np.uint32(2654435761) >> np.uint32(32 - _TABLE_BITS)
    return pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _TABLE_BITS)


def rule_lengths(base: int, rules: np.ndarray) -> np.ndarray:
    """Expansion length of each rule; a rule only uses symbols made before it."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((1 if a < base else lengths[a - base]) + (1 if b < base else lengths[b - base]))
    return np.array(lengths, np.uint32)


class Block:
    """One stored block, decoded where asked."""

    def __init__(self, row: dict):
        self.base = int(row["base"])
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.doc_ends = np.frombuffer(row["doc_ends"], "<i8")
        rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['width']}").astype(np.int64)
        # Expansions of all symbols one after the other; a terminal expands to itself.
        self.length = np.concatenate([np.ones(self.base, np.int64), lengths])
        self.start = np.cumsum(self.length) - self.length
        self.text = np.empty(int(self.length.sum()), np.uint32)
        self.text[: self.base] = np.arange(self.base)
        for r, (a, b) in enumerate(rules.tolist()):
            s, n = int(self.start[self.base + r]), int(self.length[a])
            self.text[s : s + n] = self.text[self.start[a] : self.start[a] + n]
            self.text[s + n : s + n + int(self.length[b])] = self.text[self.start[b] : self.start[b] + self.length[b]]
        self.ends = np.cumsum(self.length[self.symbols])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Token ids at positions start to stop of the block; only the symbols there are expanded."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(self.ends, [start, stop - 1], side="right")
        symbols = self.symbols[a : b + 1]
        n = self.length[symbols]
        ends = np.cumsum(n)
        out = self.text[np.repeat(self.start[symbols] - (ends - n), n) + np.arange(ends[-1])]
        skip = start - int(self.ends[a] - n[0])
        return out[skip : skip + stop - start]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(document id, position of its first token, its token ids) for each document."""
        everything = self.tokens(0, int(self.doc_ends[-1])) if len(self.doc_ends) else np.zeros(0, np.uint32)
        start = 0
        for doc, end in zip(self.doc_ids.tolist(), self.doc_ends.tolist()):
            yield doc, start, everything[start:end]
            start = end


def _blocks(tokenizer: str, end_id: int, block_tokens: int):
    def pack(number: int, ids: list[int], tokens: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([len(t) // 4 for t in tokens])
        base, rules, symbols = compress(np.frombuffer(b"".join(tokens), "<u4"))
        width = 2 if base + len(rules) <= 1 << 16 else 4
        row = {
            "block": (TaskContext.get().partitionId() << 33) + number, "n_tokens": int(ends[-1]),
            "doc_ids": np.array(ids, "<i8").tobytes(), "doc_ends": ends.astype("<i8").tobytes(), "base": base,
            "rules": rules.astype("<u4").tobytes(), "lengths": rule_lengths(base, rules).astype("<u4").tobytes(),
            "width": width, "symbols": symbols.astype(f"<u{width}").tobytes(),
        }
        types = {"width": pa.int32()} | {k: pa.int64() for k in ("block", "n_tokens", "base")}
        return pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.binary())) for k, v in row.items()], names=list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        tokens: list[bytes] = []
        size = number = 0
        for batch, texts in slices(batches):
            for doc, text in zip(batch.column(0).to_pylist(), texts):
                encoded = encode([text], tokenizer, end_id)[0]
                ids.append(doc)
                tokens.append(encoded)
                size += len(encoded) // 4
                if size >= block_tokens:
                    yield pack(number, ids, tokens)
                    ids, tokens, size, number = [], [], 0, number + 1
        if ids:
            yield pack(number, ids, tokens)

    return run


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int = 1, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks of the token ids of every row's ``text``, in ascending ``doc_id`` order, to be written as Parquet.

    ``tokenizer`` is a tokenizers JSON file that every executor can open. Rows are dealt by ranges
    of id (and a hash of the text, so that a repeated id can't fill one task).
    """
    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("doc_id"), "text")
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    return ordered.mapInArrow(_blocks(tokenizer, end_id, block_tokens), BLOCK_SCHEMA)


def read_token_blocks(blocks: DataFrame, summarize, schema: str) -> DataFrame:
    """Decode stored blocks on the executors.

    ``summarize(block number, Block)`` returns an Arrow batch of ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield summarize(row["block"], Block(row))

    return blocks.mapInArrow(run, schema)
