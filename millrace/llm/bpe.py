"""Byte-level BPE encoding and decoding by merge replay over batches of texts.

Texts are split into pieces by the tokenizer's pattern.  The pieces of a batch
that were not met before are laid out one after the other, with an inverted
index from each mergeable pair of neighbouring tokens to its positions.  Merges
are then applied in rank order, each to all its positions in all pieces at
once, and only the neighbours of a merged pair are indexed anew.  This gives the
same tokens as merging each piece by itself.

A null text is encoded as an empty one: no tokens, which decode to no bytes.
"""

from __future__ import annotations

import base64
import gc
import heapq
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.common import documents, prepare_workers

# The pattern that belongs to the published rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The same split for texts of common Latin characters only, where it is three times as fast.
LATIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
NOT_LATIN = r"[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]"  # read differently by the two
WIDE = 1 << 32
GONE = -WIDE  # a token that was merged into the one before; no pair holds it
KNOWN_CHARS = 4_000_000  # a task forgets its encoded pieces once they are longer than this together


_split_any = regex.compile(SPLIT_PATTERN).findall
_split_latin = re.compile(LATIN_PATTERN).findall
_not_latin = re.compile(NOT_LATIN).search


def pieces_of(text: str) -> list[str]:
    """The pieces that are encoded separately."""
    return _split_any(text) if _not_latin(text) else _split_latin(text)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merges of a vocabulary, and their replay over many pieces at once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = [ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)]
        self.of_bytes = np.array(pairs)  # rank of the merge of two single bytes
        codes = (self.of_byte[:, None] * WIDE + self.of_byte).ravel()
        self.joined = dict(zip(codes.tolist(), pairs))  # left * WIDE + right -> rank of the merge, or -1

    def replay(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece."""
        ranks, tokens, joined = self.ranks, self.tokens, self.joined
        whole = [ranks.get(p) for p in pieces]
        rest = [p for p, known in zip(pieces, whole) if known is None]
        data = np.frombuffer(b"".join(rest), dtype=np.uint8)
        sizes = np.array([len(p) for p in rest], dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        token = self.of_byte[data].tolist()
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        after[starts + sizes - 1], before[starts] = -1, -1

        # The inverted index: rank of a merge -> positions of its left tokens, in order.
        at = np.flatnonzero(after >= 0)
        rank_at = self.of_bytes[data[at] * np.int64(256) + data[at + 1]]
        at, rank_at = at[rank_at >= 0], rank_at[rank_at >= 0]
        by_rank = np.argsort(rank_at, kind="stable")
        found, first = np.unique(rank_at[by_rank], return_index=True)
        index = {r: p.tolist() for r, p in zip(found.tolist(), np.split(at[by_rank], first[1:]))}
        queue = found.tolist()  # sorted, so already a heap
        after, before = after.tolist(), before.tolist()
        pair_rank, push = joined.get, heapq.heappush

        while queue:
            rank = heapq.heappop(queue)
            positions = index.pop(rank)
            positions.sort()
            for left in positions:
                right = after[left]
                if right < 0 or pair_rank(token[left] * WIDE + token[right]) != rank:
                    continue  # an earlier merge took one side
                token[left], token[right] = rank, GONE
                after[left] = following = after[right]
                previous = before[left]
                if following >= 0:
                    before[following] = left
                    pair = rank * WIDE + token[following]
                    new = pair_rank(pair)
                    if new is None:
                        new = joined[pair] = ranks.get(tokens[rank] + tokens[token[following]], -1)
                    if new in index:
                        index[new].append(left)
                    elif new >= 0:
                        index[new] = [left]
                        push(queue, new)
                if previous >= 0:
                    pair = token[previous] * WIDE + rank
                    new = pair_rank(pair)
                    if new is None:
                        new = joined[pair] = ranks.get(tokens[token[previous]] + tokens[rank], -1)
                    if new in index:
                        index[new].append(previous)
                    elif new >= 0:
                        index[new] = [previous]
                        push(queue, new)

        final = np.array(token, dtype=np.int64)
        left_over = final >= 0
        ends = np.cumsum(left_over)[starts + sizes - 1] if len(rest) else []
        ids, merged, begin = final[left_over].astype(np.int32).tobytes(), [], 0
        for end in ends:
            merged.append(ids[4 * begin:4 * int(end)])
            begin = int(end)
        split = iter(merged)
        return [next(split) if known is None else known.to_bytes(4, sys.byteorder) for known in whole]


class Encoder:
    """Encodes batches of texts and remembers the pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.merges = Merges(ranks)
        self.known: dict[str, bytes] = {}  # piece -> its ids as 32-bit integers
        self.known_chars = 0

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        split = [pieces_of(t or "") for t in texts]
        if self.known_chars > KNOWN_CHARS:
            self.known.clear()
            self.known_chars = 0
        new = list(set().union(*split).difference(self.known))
        self.known_chars += sum(map(len, new))
        self.known.update(zip(new, self.merges.replay([p.encode() for p in new])))
        for pieces in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of a text as an array of integers."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gc.disable()  # pieces and tokens form no cycles, and walking them takes a tenth of the time
        try:
            encoder = Encoder(shared.value)
            for texts in batches:
                yield pd.Series(list(encoder.encode(texts.tolist())), dtype=object)
        finally:
            gc.enable()  # the worker goes on to other tasks

    return ids(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; UTF-8 if they encode a whole text."""
    shared = SparkSession.active().sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            yield pd.Series([b"".join(map(tokens.__getitem__, x.tolist())) for x in batch], dtype=object)

    return data(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``token_ids``; a column of that name is replaced."""
    prepare_workers(docs.sparkSession, megabytes=2)
    return docs.withColumn("token_ids", encode(F.col("text"), load_ranks(vocabulary)))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return counts and digests of both."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_documents(documents(spark, tables_dir).select("doc_id", "text"), path)
    decoded = encoded.select("doc_id", "token_ids", decode(F.col("token_ids"), load_ranks(path)).alias("data"))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
