"""Exact token counts of every prefix of a text, for a byte-level BPE vocabulary.

The encoding of a prefix ends with one certain token, and what stands before
that token is the encoding of a shorter prefix.  So one pass over the bytes of
a word finds the last token and the count of each of its prefixes: take the
token that ends here and that byte-pair merging keeps apart from the last token
of the prefix before it.  The counts answer how long a text is, and where to
cut it for a given budget, without encoding anything again.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from .rows import id_and_text, slices

#: White space as the splitting pattern of these vocabularies knows it.
SPACE = "\t-\r \x85\xa0  -     　"
#: The published splitting pattern of byte-level BPE vocabularies.
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
          rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in these vocabularies: printable
    ones for themselves, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PrefixCounter(dict):
    """Token counts of words, each with the white space before it; ``table`` has them for every prefix."""

    def __init__(self, vocabulary: str, limit: int = REMEMBERED_WORDS):
        super().__init__()
        model = json.loads(vocabulary)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.tokens = set(model["model"]["vocab"])
        self.endings = {t[n:] for t in self.tokens for n in range(len(t))}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        self.alphabet = byte_alphabet()
        self.word = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.piece = regex.compile(PIECES)
        self.apart: dict[tuple[str, str], bool] = {}
        self.previous: tuple[str, list[str], list[int]] = "", [""], [0]
        self.limit = limit

    def merged(self, text: str) -> list[str]:
        """Plain byte-pair merging, for the one or two tokens that ``stay_apart`` looks at."""
        parts, rank_of, none = list(text), self.ranks.get, len(self.ranks)
        while len(parts) > 1:
            ranks = [rank_of(pair, none) for pair in zip(parts, parts[1:])]
            rank = min(ranks)
            if rank == none:
                break
            i = ranks.index(rank)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of both tokens gives these two tokens again."""
        if len(self.apart) >= self.limit:
            self.apart.clear()
        found = self.apart[left, right] = self.merged(left + right) == [t for t in (left, right) if t]
        return found

    def piece_counts(self, piece: str) -> list[int]:
        """The count at every byte of a piece that merging never crosses.  It
        starts from what the previous piece has in common with this one."""
        text = "".join(map(self.alphabet.__getitem__, piece.encode()))
        tokens, endings, apart = self.tokens, self.endings, self.apart.get
        before, last, counts = self.previous
        shared = len(os.path.commonprefix([before, text]))
        last, counts = last[:shared + 1], counts[:shared + 1]
        self.previous = text, last, counts
        for stop in range(shared + 1, len(text) + 1):
            for start in range(stop - 1, -1, -1):
                token = text[start:stop]
                if token not in endings:
                    break
                if token in tokens:
                    known = apart((last[start], token))
                    if known or known is None and self.stay_apart(last[start], token):
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
        return counts[1:]

    def table(self, word: str) -> list[int]:
        """The count at every byte of a word and the white space before it."""
        counts: list[int] = []
        total = 0
        for piece in self.piece.findall(word):
            own = self.piece_counts(piece)
            if piece in ("'re", "'ve", "'ll"):  # cut within, the apostrophe and the letter are pieces of their own
                own[1] = 2
            counts += [total + n for n in own]
            total += own[-1]
        space = next((i for i, c in enumerate(word) if c not in _SPACES), len(word))
        if 1 < space < len(word):  # a prefix that ends in white space has all of it as one piece
            lead = self.piece_counts(word[:space])
            counts[:len(lead)] = lead
        return counts

    def __missing__(self, word: str) -> int:
        pieces = self.piece.findall(word)  # most are known from other words
        total = self.table(word)[-1] if len(pieces) < 2 else sum(map(self.__getitem__, pieces))
        if len(self) >= self.limit:
            self.clear()
        if len(word) < 100:
            self[word] = total
        return total

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of whole texts: the sums of their words' last counts.  New
        words are met in order, so that each continues the one before it."""
        specials = [len(self.special.findall(text)) for text in texts]
        words = [self.word.findall(text) if not n else
                 [w for part in self.special.split(text) for w in self.word.findall(part)]
                 for text, n in zip(texts, specials)]
        for word in sorted(w for w in set().union(*words) if w not in self):
            self[word]
        return [n + sum(map(self.__getitem__, w)) for n, w in zip(specials, words)]

    def prefixes(self, text: str) -> list[int]:
        """The count at every byte of a text.  A special token that is cut short counts as ordinary text."""
        out: list[int] = []
        total = at = 0
        for match in [*self.special.finditer(text), None]:
            words = self.word.findall(text[at:match.start() if match else None])
            for word in words:
                table = self.table(word)
                out += [total + n for n in table]
                total += table[-1]
            if match:
                tail = words[-1] if words else ""
                before = total - (self[tail] if tail else 0)
                out += [before + n for n in self.table(tail + match[0])[len(tail.encode()):-1]] + [total + 1]
                total, at = total + 1, match.end()
        return out


_SPACES = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{SPACE}]", c))


@functools.lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    with open(path, encoding="utf-8") as file:
        return PrefixCounter(file.read())


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and whether a text has more than ``limit`` tokens.
    Special tokens that are spelled out in a text count as one token each."""
    def count(batches):
        counter = prefix_counter(tokenizer)
        for part, texts in slices(batches):
            tokens = np.array(counter.totals(texts), np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pc.binary_length(part["text"]).cast("int64"), pa.array(tokens),
                 pa.array(tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``counts``: element i is the token count of the text's first i + 1 bytes."""
    def count(batches):
        counter = prefix_counter(tokenizer)
        for part, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([counter.prefixes(t) for t in texts], pa.list_(pa.int32()))],
                names=["doc_id", "counts"])

    return id_and_text(docs).mapInArrow(count, "doc_id bigint, counts array<int>")


def cut_points(prefixes: DataFrame, budget: int) -> DataFrame:
    """The longest prefix, in bytes, with at most ``budget`` tokens, from stored prefix counts."""
    return prefixes.selectExpr(
        "doc_id", f"coalesce(array_max(transform(counts, (n, i) -> if(n <= {int(budget)}, i + 1, 0))), 0) AS n_bytes")
