"""Encoding texts into token ids inside tasks, remembering what each word gave."""

from __future__ import annotations

import functools
import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Text to encode at a time.  The more it is, the fewer words are looked up again.
ENCODED_CHARS = 2 << 20
#: Words that show whether a tokenizer lower-cases letters and parts them from punctuation.
PROBES = ('("Été."', "Straße),", "RIVER!?", "dogs'", "[ÀÞæ]")


class TextEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers.

    A tokenizer that gives no token for white space treats each word by
    itself, so the ids of a text are those of its words put together.  Words
    repeat far more often than texts, and each is encoded once.  If the
    tokenizer also lower-cases letters and parts them from punctuation, a new
    word takes the ids of its letters from other spellings of it.  Any other
    tokenizer gets whole texts.
    """

    def __init__(self, path: str, limit: int = REMEMBERED_WORDS):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.limit = limit
        self.by_word = not self.tokenizer.encode(" \n \t", add_special_tokens=False).ids
        self.letters = Tokenizer(self.tokenizer.model)  # for lower-case letters alone, which need no other step
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.by_letters = True
        self._learn(PROBES)
        self.by_letters = [self[w] for w in PROBES] == self._ids(PROBES)
        self.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._ids(texts)
        words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self]
        if len(self) + len(new) > self.limit:
            self.clear()
            new = distinct
        self._learn(new)
        found = [self[w] for w in distinct]
        # Ids of the distinct words in a row, and for every id of the texts its place there.
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        counts = sizes[word]
        ends = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], counts)
        places += np.arange(len(places))
        ids = np.frombuffer(b"".join(found), np.uint32)[places].tobytes()
        cuts = (4 * ends[words.offsets.to_numpy()]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        whole, cores, parted = [], set(), []
        for word in words:
            # Letters up to U+00FF have one form and one lower case.  An apostrophe or a bar before them may start
            # a contraction or belong to a special token.
            if self.by_letters and word.islower() and word.isalpha() and (word.isascii() or max(word) < "\u0100"):
                cores.add(word)
                continue
            core = word.strip(string.punctuation) if self.by_letters else ""
            if core.isalpha() and (core.isascii() or max(core) < "\u0100"):
                before, _, after = word.partition(core)
                if before[-1:] not in ("'", "|"):
                    parted.append((word, before, core.lower(), after))
                    continue
            whole.append(word)
        cores = [c for c in cores.union(p[2] for p in parted) if c not in self]
        self.update(zip(cores, self._ids(cores, self.letters)))
        whole += [m for m in {m for p in parted for m in (p[1], p[3])} if m not in self]
        self.update(zip(whole, self._ids(whole)))
        for word, before, core, after in parted:
            self[word] = self[before] + self[core] + self[after]

    def _ids(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker."""
    return TextEncoder(path)
