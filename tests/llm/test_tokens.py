"""Token files, prefix counts and packing against the tokenizers library on whole texts."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagloom.llm import packing, token_counts, token_files
from tagloom.llm.encoding import TextEncoder
from tagloom.session import new_output_dir


def encoded(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + end for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_what_the_library_gives(spark, odd_docs, odd_texts, tokenizers_dir, vocabulary):
    path = new_output_dir(spark, "test")
    token_files.write_token_files(odd_docs, path, f"{tokenizers_dir}/{vocabulary}", end_id=2)
    files = token_files.read_token_files(spark, path)
    ids, start, want = encoded(f"{tokenizers_dir}/{vocabulary}", odd_texts, [2]), 0, []
    for i, x in enumerate(ids):
        want.append((i, start, len(x), crc(x)))
        start += len(x)
    assert sorted(map(tuple, token_files.token_digests(files).collect())) == want
    assert sorted(map(tuple, token_files.document_starts(files).collect())) == [w[:3] for w in want]
    assert files.filter("doc_id = 4").select("ids").first()[0] == ids[4]


def test_token_files_of_no_documents(spark, no_docs, tokenizers_dir):
    path = new_output_dir(spark, "test")
    token_files.write_token_files(no_docs, path, f"{tokenizers_dir}/word_bpe_49k.json")
    assert token_files.token_digests(token_files.read_token_files(spark, path)).count() == 0


def test_counts_match_the_library_for_texts_and_prefixes(spark, odd_docs, odd_texts, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    want = [(i, len((t or "").encode()), len(ids), len(ids) > 40)
            for i, (t, ids) in enumerate(zip(odd_texts, encoded(path, odd_texts, [])))]
    assert sorted(map(tuple, token_counts.count_tokens(odd_docs, path, 40).collect())) == want
    assert token_counts.count_tokens(no_docs, path).count() == 0

    tokenizer, counter, rng = Tokenizer.from_file(path), token_counts.prefix_counter(path), random.Random(1)
    alphabet = [*"ab c  \n\t'strelv.,!é漢🙂0\x1c\x85", "'re", "<|endoftext|>", "\r\n", " the", "aaaaaaa"]
    for _ in range(300):
        text = "".join(rng.choices(alphabet, k=rng.randint(1, 25)))
        counts = counter.prefixes(text)
        for n in range(1, len(text) + 1):
            part = text[:n]
            assert counts[len(part.encode()) - 1] == len(tokenizer.encode(part, add_special_tokens=False).ids), part


def test_cut_points_are_the_longest_prefixes_within_budget(spark, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one"), (3, "")], "doc_id bigint, text string")
    cuts = token_counts.cut_points(token_counts.prefix_counts(docs, path), 2)
    assert dict(map(tuple, cuts.collect())) == {1: len("one two"), 2: 3, 3: 0}


def test_packing_places_every_piece_without_gaps(spark, odd_docs, odd_texts, no_docs, tokenizers_dir):
    path, capacity = f"{tokenizers_dir}/word_bpe_49k.json", 512
    rows = packing.pack_documents(odd_docs, path, capacity, end_id=1).collect()
    assert packing.pack_documents(no_docs, path, capacity).count() == 0
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.start == r.piece * capacity
        by_doc[r.doc_id].append((r.piece, r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    ids = encoded(path, odd_texts, [1])
    assert {d: sum((x for _, x in sorted(p)), []) for d, p in by_doc.items()} == dict(enumerate(ids))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    digests = packing.packing_digests(odd_docs, path, capacity, end_id=1).collect()
    assert {(r.doc_id, r.piece, r.ids_crc32) for r in digests} == {(r.doc_id, r.piece, crc(r.ids)) for r in rows}


def test_sum_of_squares_fills_sequences_well():
    rng = np.random.default_rng(3)
    lengths = np.sort(np.minimum(rng.lognormal(6.5, 1, 5000).astype(int) + 1, 4096))[::-1]
    sequence, _ = packing.sum_of_squares(lengths, 4096)
    assert sequence.max() + 1 <= 1.01 * np.ceil(lengths.sum() / 4096)


def test_words_give_the_tokenizers_own_ids(tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    texts = ["'s 'street ''tis 's'S ('re) we'Re dogs'", "<|endoftext|> <|startoftext|>, x<|endoftext|>y |a|",
             "µm ªº ÿŸ İI ǅ Σας été, (Été.)", "_a_ a_b 7up! \x85 \xa0x\x1cy,", "", "\n"]
    encoder, plain = TextEncoder(path), Tokenizer.from_file(path)
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want
    assert encoder.encode(texts[::-1]) == want[::-1]  # now from memory
