"""Token counts by byte-pair merging that never makes the tokens.

A word starts as a linked list of single characters. A heap holds its adjacent pairs by merge rank;
the lowest is popped and its two symbols become one, until no known pair is left. Each merge takes
one symbol away, so the count is the initial symbols minus the merges. No identifiers are looked up
or emitted. Words repeat a lot, so each distinct word is merged once per Python worker.

Works for vocabulary files (tokenizers JSON) of the BPE kind. Null texts count as empty.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starforge.llm.texts import Memo, slices


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges, lowest rank first, leftmost on ties."""
    count = len(symbols)
    after = [*range(1, count), -1]
    before = [*range(-1, count - 1)]
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapify(heap)
    symbols = list(symbols)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        count -= 1
        k = after[i] = after[j]
        after[j] = -1
        if k >= 0:
            before[k] = i
            if (new := (symbols[i], symbols[k])) in ranks:
                heappush(heap, (ranks[new], i, new))
        if (h := before[i]) >= 0 and (new := (symbols[h], symbols[i])) in ranks:
            heappush(heap, (ranks[new], h, new))
    return count


@lru_cache(maxsize=2)
def token_counter(path: str) -> Callable[[bytes], int]:
    """A function from a UTF-8 text to its number of tokens under the vocabulary file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    if model["type"] != "BPE" or model.get("unk_token") or model.get("byte_fallback") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
        raise ValueError(f"{path}: only plain byte-pair vocabularies are supported")
    ranks = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): r for r, m in enumerate(model["merges"])}
    vocabulary, word_end = model["vocab"].keys(), model.get("end_of_word_suffix") or ""
    tokenizer = Tokenizer.from_file(path)
    specials = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
    special = re.compile("|".join(map(re.escape, specials)) or r"(?!)")

    def word_count(word: str) -> int:
        symbols = [*word[:-1], word[-1] + word_end]
        return merged_length([s for s in symbols if s in vocabulary], ranks)

    words = Memo(word_count, 800_000)

    def plain_count(text: str) -> int:
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return sum(words[w] for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text) if w) if text else 0

    def piece_count(piece: bytes) -> int:
        text = piece.decode()
        found = len(special.findall(text))
        return found + sum(map(plain_count, special.split(text))) if found else plain_count(text)

    encoded = [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a b ")]
    if encoded == ["a", "b"]:  # white space is dropped, so a text's words can be counted one by one
        pieces = Memo(piece_count, 1_500_000)
        return lambda text: sum(map(pieces.__getitem__, text.split()))
    return piece_count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; no shuffle, one pass over the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer)
        for batch, texts in slices(batches):
            tokens = np.array([count(t) for t in texts], np.int64)
            sizes = np.array([len(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
