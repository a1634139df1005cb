import math
import random

from pyspark.sql import functions as F

from regiolens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, rank string"


def _by_brute_force(rows):
    """Every score of every pair, for made-up vectors."""
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    found = set()
    for a in kept:
        if a % 10:
            continue
        first = lambda ids: sorted((-dot(a, i), i) for i in ids)
        for score, positive in first(i for i in kept if i != a and kept[i][0] == kept[a][0])[:5]:
            wanted = [(s, i) for s, i in first(i for i in kept if kept[i][0] != kept[a][0]) if -50 * score <= -100 * s <= -95 * score]
            found |= {(a, positive, n, i, -score, -s) for n, (s, i) in enumerate(wanted[:3], 1)}
    return found


def test_equals_brute_force_with_ties_and_odd_rows(spark):
    pick = random.Random(3)
    vectors = [[pick.choice([-0.5, 0.25, 0.3, 1.0]) for _ in range(12)] for _ in range(60)]
    rows = [(i, vectors[pick.randrange(60)], pick.randrange(4), 0.5, "x") for i in range(700)]
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] * 12]
    rows = [(i, odd[i % 4], *r[2:]) if i % 31 == 5 else (i, r[1], None, *r[3:]) if i % 31 == 6 else r for i, *r in
            ((r[0], *r) for r in rows)]
    table = spark.createDataFrame(rows + rows[:5], SCHEMA).repartition(3)
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == _by_brute_force(rows)


def test_short_vectors_lone_labels_and_empty_table(spark):
    rows = [(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [0.5, 0.25], 2), (3, [], 2), (10, [1.0], 3)]
    table = spark.createDataFrame([(*r, 0.0, "") for r in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 49152)]
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
