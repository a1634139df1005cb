"""Byte-level BPE token ids for many texts at once.

Such tokenizers first split a text into words and then encode each word alone.
Here numpy splits the texts and the tokenizer encodes each distinct word once,
which is several times faster on running text and gives the same ids.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tiktoken import Encoding

from regiolens.llm.text_arrays import code_points, pieces, run_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Letters that form a word of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
MOST_WORDS = 1 << 19  # words remembered at a time


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)],
                     np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def word_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word begins: a run of letters, of digits or of other signs, with one space before it if any.

    White space before a word's own space, and at the end of a text, is a word too.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _kinds()[codes]
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    begins = text_start[:n].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before a word stands alone, or joins the word if it is a plain space.
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~text_start[1:n])
    begins[last] = True
    begins[last[codes[last] == 32] + 1] = False
    mark = np.flatnonzero((codes == 39) & begins)
    ahead = np.concatenate([codes, np.zeros(3, codes.dtype)])
    ends = np.concatenate([text_start, np.ones(2, bool)])
    for letters in CONTRACTIONS:
        found = mark[ahead[mark + 1] == ord(letters[0])]
        found = found[~ends[found + 1]]
        if len(letters) == 2:
            found = found[(ahead[found + 2] == ord(letters[1])) & ~ends[found + 2]]
        begins[found + 1] = False
        after = found + 1 + len(letters)
        begins[after[after < n]] = True
        if len(letters) == 2:
            begins[found + 2] = False
    # White space that follows a contraction keeps to the rules above.
    begins[last[codes[last] == 32] + 1] = False
    return np.flatnonzero(begins)


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordTokenizer:
    """Encodes texts with the byte-level BPE tokenizer that a ``tokenizers`` JSON file defines.

    It must split words as ``word_starts`` does and number its tokens in the order
    of its merges; others are refused.
    """

    def __init__(self, definition: str):
        content = json.loads(definition)
        splitter, model = content.get("pre_tokenizer") or {}, content["model"]
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", [])]
        if (splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True)
                or content.get("normalizer") or merged != sorted(merged)):
            raise ValueError("a byte-level BPE tokenizer with the standard word pattern is needed")
        special, names = {x["content"] for x in content.get("added_tokens", [])}, _byte_names()
        ranks = {bytes(names[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.words = Encoding("words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})
        self.zero = ranks[b"\0"]
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word; new words are encoded."""
        hashes, first, inverse = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) > MOST_WORDS:
            self._forget()
        slots = np.array([self.slots.get(k, -1) for k in hashes.tolist()], np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = len(self.slots) + np.arange(len(new))
            self.slots.update(zip(hashes[new].tolist(), slots[new].tolist()))
            ids, lengths = self._encoded(data, starts[first[new]], ends[first[new]])
            self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])
        return slots[inverse]

    def _encoded(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words and how many each has; one call encodes all, parted by zero bytes."""
        at = np.cumsum(ends - starts + 1)
        joined = np.zeros(at[-1], np.uint8)
        inside = np.ones(len(joined), bool)
        inside[at - 1] = False
        shift = starts - (at - (ends - starts + 1))
        joined[inside] = data[(np.arange(len(joined)) + np.repeat(shift, ends - starts + 1))[inside]]
        if np.count_nonzero(joined == 0) > len(starts):  # a word holds a zero byte itself
            ids = [self.words.encode_ordinary(data[i:j].tobytes().decode("utf-8", "replace")) for i, j in zip(starts, ends)]
            return np.concatenate(ids).astype(np.uint32), np.array([len(x) for x in ids], np.int64)
        ids = self.words.encode_to_numpy(joined.tobytes().decode("utf-8", "replace"), disallowed_special=())
        zeros = np.flatnonzero(ids == self.zero)
        return ids[ids != self.zero], np.diff(zeros, prepend=-1) - 1

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, token ids, offsets of each text's ids) with ``end_id`` after each text."""
        for row, data, offsets in pieces(column):
            codes, at = code_points(data)
            begins = word_starts(codes, np.searchsorted(at, offsets))
            starts = at[begins]
            slots = self._slots(data, starts, np.append(starts[1:], len(data))) if len(starts) else begins
            lengths = self.lengths[slots]
            words = np.searchsorted(starts, offsets)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            texts = ends[words] + np.arange(len(offsets))  # one more id for each text before
            shift = np.searchsorted(words[1:], np.arange(len(slots)), "right")
            ids = np.full(texts[-1], end_id, np.uint32)
            source = np.cumsum(self.lengths) - self.lengths
            each = np.arange(ends[-1])
            ids[each + np.repeat(shift, lengths)] = self.ids[each + np.repeat(source[slots] - ends[:-1], lengths)]
            yield row, ids, texts
