import random
import re

from tests.llm.conftest import prose

from regiolens.llm.license_scan import PHRASES, TEMPLATES, SuffixAutomaton, scan_licenses


def test_matching_statistics_equal_brute_force():
    pick = random.Random(3)
    for _ in range(150):
        known = [[pick.randint(0, 3) for _ in range(pick.randint(1, 12))] for _ in range(3)]
        text = [pick.randint(0, 4) for _ in range(30)]
        runs = {tuple(x[i:j]) for x in known for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        expected = [max((n for n in range(1, i + 1) if tuple(text[i - n:i]) in runs), default=0) for i in range(1, 31)]
        assert [length for _, length in SuffixAutomaton(known).matches(text)] == expected


def test_phrases_equal_a_plain_search(documents):
    pick = random.Random(5)
    parts = ["MIT", "License", "license", "mit license", "Apache", "General  Public", "general-public", "GNU", "ü", "\n", ".", "x1"]
    rows = [(i, " ".join(pick.choices(parts, k=pick.randint(0, 14)))) for i in range(400)] + [(900, None), (901, "mitlicense")]
    found = {r.doc_id: r for r in scan_licenses(documents(rows)).collect()}
    for key, text in rows:
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        places = [(i, name) for phrase, name in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, r = [i for i, _ in places], found[key]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({name for _, name in places}))


def test_templates_are_found_despite_edits(documents):
    words = TEMPLATES["bsd"].split()
    edited = " ".join(words[:9] + ["whatsoever"] + words[10:])
    rows = [(1, f"{prose(1, 30)} {edited} {prose(2, 30)}"), (2, " ".join(words[:6])), (3, prose(3, 2000))]
    found = {r.doc_id: r for r in scan_licenses(documents(rows)).collect()}
    assert found[1].labels == "bsd" and found[1].spans[0].first_word == 30 and 0.7 < found[1].score < 1
    assert found[2].labels == "" and 0 < found[2].score < 0.7
    assert found[3].labels == "" and found[3].score == 0
    assert scan_licenses(documents([])).count() == 0
