import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tests.llm.conftest import prose
from tokenizers import Tokenizer

from regiolens.llm.packing import pack, packing_patterns
from regiolens.llm.tokens import WordTokenizer


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer(tokenizer_file):
    plain = Tokenizer.from_file(tokenizer_file)
    plain.encode_special_tokens = True
    with open(tokenizer_file, encoding="utf-8") as file:
        fast = WordTokenizer(file.read())
    pick = random.Random(2)
    parts = ["'s", "'re", "'", "'t", "a", " ", "  ", "\n", "\t", "é", "9", "٣", "!", "...", "the", "'LL", " '", "日本", "😀",
             "<|endoftext|>", "\0", " ", "　"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(3000)] + [None]
    found = [ids[a:b].tolist() for _, ids, at in fast.encode(pa.array(texts), 1) for a, b in zip(at[:-1], at[1:])]
    assert found == [x.ids + [1] for x in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_cover_documents_and_fill_sequences(documents, tokenizer_file):
    rows = [(i, prose(i, 1 + i * i % 90)) for i in range(200)] + [(500, None), (501, ""), (502, prose(1, 900)), (503, prose(1, 900))]
    found = pack(documents(rows), tokenizer_file, size=128).collect()
    plain, by_document, by_sequence = Tokenizer.from_file(tokenizer_file), defaultdict(list), defaultdict(list)
    for r in found:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for key, text in rows:
        ids, end = plain.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(by_document[key], key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids)
            end += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:end], "<u4").tobytes())
        assert end == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(by_sequence) <= 1.05 * sum(r.length for r in found) / 128 + 1
    assert pack(documents([]), tokenizer_file).count() == 0


def test_patterns_use_every_length_as_often_as_it_occurs():
    pick = random.Random(1)
    for _ in range(200):
        histogram = {pick.randint(1, 50): pick.randint(1, 300) for _ in range(pick.randint(0, 20))}
        used = defaultdict(int)
        for count, lengths in packing_patterns(histogram, 50):
            assert sum(lengths) <= 50
            for length in lengths:
                used[length] += count
        assert used == histogram
