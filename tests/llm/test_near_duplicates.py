import random

from tests.llm.conftest import prose

from regiolens.llm import near_duplicates
from regiolens.llm.components import connected_components


def _expected(rows, size, percent):
    """Components by comparing all pairs."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {key: key for key in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def _rows():
    """Base texts, exact copies, and copies with a few words replaced, in groups of several sizes."""
    pick, rows = random.Random(4), [(1000, None), (1001, ""), (1002, " \t"), (1003, "one"), (1004, "ONE"), (1005, "one two")]
    for group, copies in enumerate((60, 12, 3, 1, 1)):
        base = prose(group, 120).split()
        for copy in range(copies):
            words = list(base)
            for _ in range(pick.randint(0, 5)):
                words[pick.randrange(120)] = prose(pick.random(), 1)
            rows.append((group * 100 + copy, " ".join(words)))
    return rows


def test_equals_all_pairs_comparison(documents):
    rows = _rows()
    for size, percent in ((3, 85), (5, 80)):
        found = near_duplicates.near_duplicate_groups(documents(rows), shingle_words=size, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in found} == _expected(rows, size, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_split_into_blocks_lose_no_link(documents, monkeypatch):
    rows = _rows()
    for limit, size in (("BLOCK_SHINGLES", 1000), ("BLOCK_SETS", 7)):
        with monkeypatch.context() as patch:
            patch.setattr(near_duplicates, limit, size)
            found = near_duplicates.near_duplicate_groups(documents(rows), shingle_words=3, percent=85).collect()
            assert {r.doc_id: r.component_id for r in found} == _expected(rows, 3, 85)


def test_missing_keys_repeated_rows_and_empty_table(documents):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None)]
    found = near_duplicates.near_duplicate_groups(documents(rows)).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in found if r.doc_id) == [("7", 7, True)] * 2
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2
    assert near_duplicates.near_duplicate_groups(documents([])).count() == 0


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 30)] + [(50, 50), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 30)}}
