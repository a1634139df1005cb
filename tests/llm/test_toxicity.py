from tests.llm.conftest import prose

from regiolens.llm import toxicity


def test_learns_sentences_from_document_labels(spark, documents):
    # "grobnik" and its forms are an insult invented for this test.
    texts = [(i, ". ".join([prose(i, 8), prose(i + 900, 6), *(["du grobnik" + "ey" * (i % 3)] if i % 3 == 0 else []), prose(-i, 7)]))
             for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(201, None)], "doc_id long, toxic int")
    model = toxicity.train(documents(texts), labels)
    odd = [(1000, None), (1001, ""), (1002, "?!"), (1003, "Grobnik!"), (299, texts[299][1])]
    found = toxicity.predict(documents(texts[200:] + odd), model).collect()
    assert len(found) == 105 and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.predicted} == {i for i in range(200, 300) if i % 3 == 0} | {1003}
    by_key = {r.doc_id: r for r in found}
    assert [by_key[i].score for i in (1000, 1001, 1002)] == [0, 0, 0]
    span = by_key[201].offending[0]
    assert "grobnik" in texts[201][1][span.start:span.start + span.length]


def test_without_labels_all_score_zero(spark, documents):
    model = toxicity.train(documents([(1, "a b")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.predict(documents([(1, "a b")]), model).first().score == 0
    assert toxicity.predict(documents([]), model).count() == 0
