import random

import pytest

SYLLABLES = "ka lo mi ren tu sha vo del pra ni".split()


def prose(seed, words):
    """Made-up text of random words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs, with extra columns named like results."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x", 1.5, True) for i, t in rows],
                                     "doc_id long, text string, labels string, score double, kept boolean")

    return build
