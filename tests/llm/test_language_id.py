import math
from collections import Counter

import pytest

from regiolens.llm import language_id

# Two invented languages that share letters but not syllables.
NORTH = ["skarn vik ulfrid", "vik skarn tjorn", "ulfrid tjorn skarn vik", "tjorn vik"]
SOUTH = ["malo perina uva", "uva malo sorela", "perina sorela malo", "sorela uva"]


def test_predicts_unseen_texts_and_odd_rows(spark):
    rows = [(t, "north") for t in NORTH] + [(t, "south") for t in SOUTH] + [(None, "south"), ("malo", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(1, "ULFRID VIK!"), (2, "malo, uva"), (3, None), (4, "12 ... 7"), (5, ""), (2, "malo, uva"), (6, "uva malo " * 50_000)]
    found = language_id.predict(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: r.lang_pred for r in found} == {1: "north", 2: "south", 3: "und", 4: "und", 5: "und", 6: "south"}
    assert all(0 <= r.score <= 1 and (r.score > 0.5) == (r.lang_pred != "und") for r in found)


def test_without_labels_nothing_is_known(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train(empty)
    assert language_id.predict(empty, model).count() == 0
    assert language_id.predict(spark.createDataFrame([(1, "vik")], "doc_id long, text string"), model).first().lang_pred == "und"


def test_posterior_equals_plain_naive_bayes(spark):
    def grams(text):
        letters = [c.lower() if c.isalpha() else " " for c in text]
        return Counter(tuple(letters[i:i + size]) for size in (2, 3) for i in range(len(letters) - size + 1))

    rows = [(t, "north") for t in NORTH] + [(t, "south") for t in SOUTH[:2]]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    known = {name: sum((grams(t) for t, lang in rows if lang == name), Counter()) for name in ("north", "south")}
    prior = {name: sum(lang == name for _, lang in rows) / len(rows) for name in known}
    texts = ["vik malo", "UVA, sk!", "Ärn", "m", "tjo ela", "perina"]
    for r in language_id.predict(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect():
        weight = {name: prior[name] * math.exp(sum(n * math.log((own[g] + 0.5) / (own.total() + 0.5 * 65536)) for g, n in grams(texts[r.doc_id]).items()))
                  for name, own in known.items()}
        best = max(weight, key=weight.get)
        assert r.lang_pred == best and r.score == pytest.approx(weight[best] / sum(weight.values()), rel=1e-4)


def test_too_many_languages_fail_before_training(spark):
    rows = spark.range(9).selectExpr("'a' as text", "cast(id as string) as lang")
    with pytest.raises(ValueError, match="more than 8"):
        language_id.train(rows, max_languages=8)
