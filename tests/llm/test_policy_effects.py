import math
import random
import re

from regiolens.llm.policy_effects import MEASURES, measure_texts, policy_effects

RULES = [(1, "a", "short", "words", 3.0, None), (2, "a", "long words", "mean_word_length", math.nan, 4.0), (3, "b", "symbols", "word_character_share", 0.6, 1.0),
         (4, "b", "repeats", "repeated_line_share", None, 0.3), (5, "b", "same words", "distinct_word_share", 0.5, None), (6, "b", "typo", "wrods", 9.0, 9.0)]


def _measures(text):
    text = text or ""
    words, lines = re.findall(r"[^\W_]+", text), [x for x in text.split("\n") if re.search(r"[^\W_]", x)]
    share = lambda a, b: a / b if b else 0.0
    size = sum(map(len, words))
    return (float(len(words)), share(size, len(words)), share(size, len(text)), share(len({w.lower() for w in words}), len(words)),
            share(len(lines) - len(set(lines)), len(lines)))


def test_effects_equal_a_plain_count(spark, documents):
    pick = random.Random(2)
    parts = ["a", "Straße", "ÄB", "٣٤", "x_y", "##", "\n", "one line\n", "🙂", "A"]
    texts = [" ".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(400)] + [None, "", "\n\n"]
    table = documents(list(enumerate(texts)))
    found = [tuple(r) for r in measure_texts(table).select(*MEASURES).collect()]
    assert all(math.isclose(x, y) for a, b in zip(sorted(found), sorted(map(_measures, texts))) for x, y in zip(a, b))
    policies = spark.createDataFrame(RULES, "rule_id long, version string, rule string, measure string, lowest double, highest double")
    broken = []
    for text in texts:
        values = dict(zip(MEASURES, _measures(text)))
        broken.append({i for i, _, _, m, low, high in RULES if m in values and (
            low is not None and values[m] < low or high is not None and values[m] > high)})
    version = {i: {j for j, v, *_ in RULES if v == own} for i, own, *_ in RULES}
    expected = {i: (sum(i in b for b in broken), sum(b & version[i] == {i} for b in broken), sum(not b & version[i] for b in broken)) for i in version}
    assert {r.rule_id: (r.rejected, r.rejected_alone, r.kept) for r in policy_effects(table, policies).collect()} == expected
    assert {tuple(r)[3:] for r in policy_effects(documents([]), policies).collect()} == {(0, 0, 0)}
    assert policy_effects(table, policies.limit(0)).count() == 0
