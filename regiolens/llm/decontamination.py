"""Benchmark decontamination: find test items that documents quote with small edits.

Items and documents are words; a quote may differ from the item by a share of its
words.  A CGK embedding reads a sequence with a random walk that stays on a word or
moves on, depending on step and word, so sequences that differ by few edits give walks
that agree in most steps.  The words read at a few sampled steps form a hash key.

Walks that met an edit seldom get back in step, so a long window is embedded in pieces: a walk
starts at every word of an item and of a document and takes few steps.  However the edits
lie, some pieces of an item-sized window hold none.  Independent walks are repeated until they find the
wanted share of trial quotes in which the most edits allowed are spread evenly, which leaves the shortest
pieces.  A shared key says where the whole item would lie; an exact edit distance over that
window decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.llm.text_arrays import LOWER, WORD, mixed, pieces, run_hashes, runs, window_hashes

STEPS = 7
SAMPLES = 4
LEAST_MOVES = 2  # a key stands for three successive words at least
TRIALS = 400
MOST_WALKS = 64  # one for each bit of a hash
BLOCK_WORDS = 500_000  # item words held at a time, with a key of each walk: 100 MB
_TURNS = mixed(np.arange(1, STEPS + 1, dtype=np.uint64)) | np.uint64(1)


def distances(item: list[int], words: list[int], anywhere: bool) -> list[int]:
    """For each end in ``words``, the least edits that turn ``item`` into words up to there.

    They start at the first word, or ``anywhere``.  A column of the table of distances is held as
    two integers, whose bits say where it rises and falls.
    """
    whole, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    rises, falls, last, found = whole, 0, len(item), []
    for word in words:
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same
        right_up, right_down = falls | (whole & ~(level | rises)), rises & level
        last += bool(right_up & top) - bool(right_down & top)
        found.append(last)
        right_up, right_down, same = (right_up << 1 | (not anywhere)) & whole, right_down << 1 & whole, same | falls
        rises, falls = right_down | (whole & ~(same | right_up)), right_up & same
    return found


def closest(item: np.ndarray, words: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Edits, first word and length of the part of ``words`` that is closest to ``item``; None above ``most`` edits."""
    item, words = item.tolist(), words.tolist()
    ends = distances(item, words, True)
    if not ends or min(ends) > most:
        return None
    edits = min(ends)
    end = ends.index(edits) + 1
    back = distances(item[::-1], words[:end][::-1], False)
    length = min((n for n, x in enumerate(back, 1) if x == edits), key=lambda n: abs(n - len(item)))
    return edits, end - length, length


class Walks:
    """The keys of random walks from places in a sequence of words."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(STEPS, np.uint64)])
        self.bits = [mixed(self.words * turn) for turn in _TURNS]  # one for each walk

    def keys(self, start: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
        """The key of the walk from each place, and how many words it moved on."""
        sampled = np.sort(np.random.default_rng(walk).choice(STEPS, SAMPLES, replace=False))
        key, at = np.zeros(len(start), np.uint64), start.copy()
        for step in range(sampled[-1] + 1):
            if step in sampled:
                key = key * np.uint64(0x9E3779B97F4A7C15) + self.words[at]
            if step < sampled[-1]:
                at += ((self.bits[step][at] >> np.uint64(walk)) & np.uint64(1)).astype(np.int64)
        return mixed(key), at - start


def _keys_within(words: np.ndarray, offsets: np.ndarray, walk: int, walks: Walks) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks that stay within their own sequence, and where they start."""
    start = np.arange(len(words))
    key, moves = walks.keys(start, walk)
    kept = np.flatnonzero((moves >= LEAST_MOVES) & (start + moves < np.repeat(offsets[1:], np.diff(offsets))))
    return key[kept], kept


def walks_needed(items: list[np.ndarray], edit_share: float, recall: float) -> int:
    """How many walks find the share ``recall`` of trial quotes at every length, and all exact ones."""
    order = sorted(range(len(items)), key=lambda i: len(items[i]))
    chosen = [items[i] for i in dict.fromkeys(order[k] for k in np.linspace(0, len(order) - 1, TRIALS).astype(int))]
    flat, offsets = np.concatenate(chosen), np.concatenate([[0], np.cumsum([len(x) for x in chosen])])
    edited = flat.copy()
    for a, item in zip(offsets, chosen):
        most = int(edit_share * len(item))
        edited[a + (np.arange(1, most + 1) * (len(item) + 1) // (most + 1)) - 1] = np.uint64(0)
    text = np.repeat(np.arange(len(chosen)), np.diff(offsets))
    own, other, found = Walks(flat), Walks(edited), np.zeros(len(chosen), bool)
    classes = np.array_split(np.arange(len(chosen)), max(1, len(chosen) // 50))
    for walk in range(MOST_WALKS):
        key, start = _keys_within(flat, offsets, walk, own)
        found[text[start[key == other.keys(start, walk)[0]]]] = True
        if all(found[own].mean() >= recall for own in classes):
            return walk + 1
    return MOST_WALKS


class ItemIndex:
    """The keys of all walks from every word of the items."""

    def __init__(self, keys: list, items: list[np.ndarray], edit_share: float, walks: int):
        self.keys, self.items = keys, items
        self.size = np.array([len(x) for x in items])
        self.most = (edit_share * self.size).astype(np.int64)
        flat, offsets = np.concatenate(items), np.concatenate([[0], np.cumsum(self.size)])
        self.item = np.repeat(np.arange(len(items)), self.size)
        self.offset = np.arange(len(flat)) - offsets[self.item]
        self.pairs = np.zeros(1 << 22, bool)
        self.pairs[window_hashes(flat, 2) >> np.uint64(42)] = True
        own, reached, self.tables = Walks(flat), np.zeros(len(items), bool), []
        while len(self.tables) < walks or not reached.all() and len(self.tables) < MOST_WALKS:
            key, start = _keys_within(flat, offsets, len(self.tables), own)
            reached[self.item[start]] = True
            order = np.argsort(key, kind="stable")
            seen = np.zeros(1 << 22, bool)
            seen[key >> np.uint64(42)] = True
            self.tables.append((seen, key[order], start[order]))

    def search(self, words: np.ndarray, offsets: np.ndarray):
        """Yield (text, item, edits, first word, words) for the best place of each item in each text."""
        if len(words) <= LEAST_MOVES:
            return
        unknown = np.concatenate([[0], np.cumsum(~self.pairs[window_hashes(words, 2) >> np.uint64(42)])])
        start = np.flatnonzero(unknown[LEAST_MOVES:] == unknown[:-LEAST_MOVES])
        walks, hits = Walks(words), []
        for walk, (seen, keys, place) in enumerate(self.tables):
            key, moves = walks.keys(start, walk)
            near = np.flatnonzero(seen[key >> np.uint64(42)] & (moves >= LEAST_MOVES))
            low, high = np.searchsorted(keys, key[near]), np.searchsorted(keys, key[near], "right")
            count = high - low
            which = place[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]
            hits.append(np.stack([self.item[which], np.repeat(start[near], count) - self.offset[which],
                                  np.repeat(start[near], count)]))
        item, first, at = np.concatenate(hits, axis=1)
        text = np.searchsorted(offsets, at, "right") - 1
        # a quote has at most two unknown pairs an edit, also in the part that lies within it wherever it starts
        most, size = self.most[item], self.size[item]
        a = np.clip(first + most, offsets[text], offsets[text + 1])
        b = np.clip(first + size - most - 1, a, np.maximum(a, offsets[text + 1] - 1))
        likely = np.flatnonzero((unknown[np.minimum(b, len(unknown) - 1)] - unknown[np.minimum(a, len(unknown) - 1)] <= 2 * most)
                                & (first + most >= offsets[text]) & (first + size - most <= offsets[text + 1]))
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, i, place in np.unique(np.stack([text, item, first])[:, likely], axis=1).T.tolist():
            if found.get((row, i), (1,))[0] == 0:
                continue
            sought, allowed = self.items[i], int(self.most[i])
            low, high = max(place - allowed, int(offsets[row])), min(place + len(sought) + allowed, int(offsets[row + 1]))
            exact = place >= low and np.array_equal(words[place:place + len(sought)], sought) and place + len(sought) <= high
            best = (0, place - low, len(sought)) if exact else closest(sought, words[low:high], allowed) if allowed else None
            if best and ((row, i) not in found or best[0] < found[row, i][0]):
                found[row, i] = best[0], low + best[1] - int(offsets[row]), best[2]
        for (row, i), best in found.items():
            yield row, i, *best


def _words(column: pa.Array):
    """Yield (first row, word hashes, offsets of each text's words)."""
    for row, data, offsets in pieces(column):
        data = LOWER[data]
        starts, ends, at = runs(WORD[data], offsets)
        yield row, run_hashes(data, starts, ends), at


def contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text", edit_share: float = 0.15,
                 least_words: int = 5, recall: float = 0.98) -> DataFrame:
    """Pairs of documents and benchmark items they quote, one row for each.

    Words are runs of letters and digits, A-Z as a-z, so punctuation and layout do not
    matter.  A quote differs from the whole item by at most ``edit_share`` of the item's
    words, rounded down.  Exact quotes are all found; of the hardest ones, with the most
    edits spread evenly, about the share ``recall``, of others more.  Columns: both keys, ``edits``, and ``first_word`` and
    ``n_words`` of the quote with the fewest edits.

    Items that are null or have fewer than ``least_words`` words are too common to be
    quotes and match nothing; null documents match nothing.  Items are searched for in
    blocks of bounded size, each in one pass over all documents.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text")).where(
        "item is not null and text is not null").distinct()
    blocks = items.agg(F.ceil(F.sum(F.length("text")) / (4 * BLOCK_WORDS)).alias("n")).first()["n"] or 1
    kind, item_kind = (frame.schema[name].dataType.simpleString() for frame, name in ((documents, key), (benchmark, item_key)))
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    results = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").toArrow().combine_chunks()
        column = table["text"].combine_chunks()
        sought = [words[a:b] for _, words, at in _words(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
                  for a, b in zip(at[:-1], at[1:])] if len(table) else []
        kept = [i for i, x in enumerate(sought) if len(x) >= least_words]
        keys = [table["item"][i].as_py() for i in kept]
        sought = [sought[i] for i in kept]
        walks = walks_needed(sought, edit_share, recall) if sought else 0
        shared = spark.sparkContext.broadcast((keys, sought, edit_share, walks))

        def search(batches, shared=shared):
            if not shared.value[0]:
                return
            index = ItemIndex(*shared.value)
            for batch in batches:
                found = [(row + i, *rest) for row, words, at in _words(batch.column(1)) for i, *rest in index.search(words, at)]
                yield pa.record_batch([batch.column(0).take(pa.array([x[0] for x in found], pa.int64())),
                                       pa.array([index.keys[x[1]] for x in found], table.schema.field("item").type),
                                       *(pa.array([x[i] for x in found], pa.int64()) for i in (2, 3, 4))],
                                      ["key", "item", "edits", "first_word", "n_words"])

        results.append(source.mapInArrow(search, f"key {kind}, item {item_kind}, edits long, first_word long, n_words long"))
    pairs = results[0]
    for other in results[1:]:
        pairs = pairs.union(other)
    return pairs.select(F.col("key").alias(key), F.col("item").alias(item_key), "edits", "first_word", "n_words")
