import math
import random
from collections import Counter

from pyspark.sql import functions as F
from tests.llm.conftest import prose

from regiolens.llm.importance_sampling import _kth_largest, bucket_bits, log_weights, resample, train


def test_keeps_texts_like_the_target(documents):
    words = prose(0, 80).split()
    texts = [" ".join(random.Random(i).choices(words, k=400)) for i in range(300)]
    good = list(enumerate(texts))
    bad = [(1000 + i, texts[i].replace(" ", "### ")) for i in range(40)]
    odd = [(2000, None), (2001, "")]
    corpus = documents(good + bad + odd)
    model = train(corpus, documents(good[:200]))
    found = {r.doc_id: r for r in resample(corpus, model).collect()}
    assert {k for k, r in found.items() if not r.kept} == {k for k, _ in bad}
    assert found[2000].log_weight == found[2001].log_weight == 0
    assert sum(r.kept for r in resample(corpus, model, keep=25).collect()) == 25
    assert sum(r.kept for r in resample(corpus, model, keep=0).collect()) == 0
    assert resample(documents([]), train(documents([]), documents([]))).count() == 0


def test_kth_largest_equals_sorting(spark):
    values = [(i * 2654435761) % (1 << 32) for i in range(500)] + [7] * 5 + [(1 << 32) - 1, 0]
    frame = spark.createDataFrame([(v,) for v in values], "value long")
    ordered = sorted(values, reverse=True)
    assert all(_kth_largest(frame, k) == ordered[k - 1] for k in (1, 2, 250, 503, 507))


def test_weights_equal_plain_counts(documents):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ash birch cedar elm fir".split(), k=rng.randint(1, 30))) for _ in range(60)]
    target = [t for t in texts if "ash birch" in t]
    corpus, wanted = documents(list(enumerate(texts))), documents(list(enumerate(target)))
    unseen = {r.doc_id for r in wanted.where("pmod(xxhash64(text), 5) = 0").collect()}

    def grams(text, size):
        words = text.split()
        return [("again",) if size == 2 and a[0] == a[1] else a for a in zip(*(words[i:] for i in range(size)))]

    expected = [0.0] * len(texts)
    for size in (1, 2):
        raw = Counter(g for t in texts for g in grams(t, size))
        own = Counter(g for i, t in enumerate(target) if i not in unseen for g in grams(t, size))
        for i, text in enumerate(texts):
            for g in grams(text, size):
                share = raw[g] / raw.total()
                expected[i] += math.log((own[g] + 100 * share) / (own.total() + 100) / share)
    found = {r.doc_id: r.log_weight for r in log_weights(corpus, train(corpus, wanted, smoothing=100)).collect()}
    assert all(math.isclose(found[i], w, abs_tol=1e-4) for i, w in enumerate(expected))


def test_buckets_grow_with_the_corpus(spark):
    text = F.repeat(F.lit("word "), 200_000).alias("text")
    assert [bucket_bits(spark.range(rows).select(text)) for rows in (0, 1, 1600)] == [14, 14, 16]
