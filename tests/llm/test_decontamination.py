import random

import numpy as np
import pytest
from tests.llm.conftest import prose

from regiolens.llm.decontamination import closest, contaminated


def _edits(a, b):
    """The least edits between two whole sequences, by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return row[-1]


def test_closest_part_equals_full_search():
    pick = random.Random(1)
    for _ in range(800):
        item, words = ([pick.randint(0, 3) for _ in range(pick.randint(low, 9))] for low in (1, 0))
        most = pick.randint(0, 5)
        parts = [_edits(item, words[i:j]) for j in range(1, len(words) + 1) for i in range(j)]
        found = closest(np.array(item, np.uint64), np.array(words, np.uint64), most)
        if min(parts, default=99) > most:
            assert found is None or found[0] == len(item) <= most  # an item may be edited away
        elif found is not None:
            edits, first, length = found
            assert edits == min(*parts, len(item)) and (edits == len(item) or _edits(item, words[first:first + length]) == edits)


def test_finds_exact_and_edited_quotes_only(spark, documents):
    items = [(i, prose(1000 + i, 20 + i)) for i in range(30)] + [(90, None), (91, ""), (92, "ka lo"), (3, prose(1003, 23))]
    pick, rows, expected = random.Random(8), [(500, None), (501, ""), (502, prose(7, 5000))], {}
    for i in range(30):
        words, edits = items[i][1].split(), i % 4
        for place in pick.sample(range(len(words)), edits):
            words[place] = "changed"
        rows.append((i, f"{prose(i, 40)} {', '.join(words).upper()}. {prose(-i, 40)}"))
        expected[i, i] = (edits, 40)
    found = contaminated(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.edits, r.first_word) for r in found if r.edits == expected[r.doc_id, r.item_id][0]} == expected
    assert len(found) == len(expected)
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(documents(rows), none).count() == contaminated(documents([]), none).count() == 0


def _edited(words, kind, pick):
    """A copy of the words with as many edits as 15 % of them allow."""
    most, words = int(0.15 * len(words)), list(words)
    half = range(len(words) // 2)
    if kind == "opening replaced":
        words[:most] = [f"changed{i}" for i in range(most)]
    elif kind == "opening dropped":
        del words[:most]
    elif kind == "ending dropped":
        del words[len(words) - most:]
    for place in sorted(pick.sample(half, most), reverse=True):
        if kind == "first half replaced":
            words[place] = f"changed{place}"
        elif kind == "first half deleted":
            del words[place]
        elif kind == "first half inserted":
            words.insert(place, f"put{place}")
    if kind == "evenly replaced":
        for i in range(most):
            words[(i + 1) * len(words) // (most + 1)] = f"changed{i}"
    return words


KINDS = ["opening replaced", "opening dropped", "ending dropped", "first half replaced", "first half deleted", "first half inserted",
         "evenly replaced"]


@pytest.mark.parametrize("size", [7, 20, 59, 200, 900])
def test_finds_quotes_with_the_most_edits_anywhere(spark, documents, size):
    pick = random.Random(size)
    items = [(i, prose(3000 + i, size)) for i in range(40)]
    rows = [(100 * k + i, f"{prose(i, 30)} {' '.join(_edited(text.split(), kind, pick))} {prose(-i, 30)}")
            for k, kind in enumerate(KINDS) for i, text in items]
    found = {(r.doc_id, r.item_id) for r in contaminated(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert all(doc % 100 == item for doc, item in found)
    for k, kind in enumerate(KINDS):
        assert sum((100 * k + i, i) in found for i, _ in items) >= 36, kind
