import random
import re
from collections import Counter

from regiolens.llm.quality_ledger import ablation, passes, quality_ledger


def _measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\f\v")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_a_plain_count(documents):
    pick = random.Random(6)
    parts = ["a", "b", "ä", "a b c", " ", "\n", "\t", "#", "|", " ", "x y", "😀", "\r\n", "\x0b"]
    rows = [(i, " ".join(pick.choices(parts, k=pick.randint(0, 40)))) for i in range(500)] + [(900, None), (901, "a b c " * 3000)]
    found = {r.doc_id: r for r in quality_ledger(documents(rows)).collect()}
    for key, text in rows:
        r = found[key]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measured(text)


def test_policies_and_ablation_read_the_ledger(documents):
    good = " ".join(f"word{i}" for i in range(60))
    ledger = quality_ledger(documents([(1, good), (2, "short"), (3, good + " #" * 30), (4, "same old thing " * 40), (5, "# # #")]))
    assert {r.doc_id for r in ledger.where(passes("base")).collect()} == {1, 3}
    assert {r.doc_id for r in ledger.where(passes("prose-1")).collect()} == {1}
    effect = {(r.policy, r.rule): (r.n_failed, r.n_failed_alone) for r in ablation(ledger).collect()}
    assert effect["prose-1", "many_symbols"] == (2, 1) and effect["base", "few_words"] == (2, 2)


def test_filters_stay_above_the_measurements(documents):
    ledger = quality_ledger(documents([(1, "a b c " * 30), (2, None)]))
    kept = ledger.where(passes("prose-1")).where("n_words > 10")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate") and plan.count("array_distinct") == ledger._jdf.queryExecution(
        ).optimizedPlan().toString().count("array_distinct")
    assert kept.count() == 0
