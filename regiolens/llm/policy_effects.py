"""What each rule of a versioned quality policy does to a corpus.

Rules are rows: the allowed range of one measure of a text.  Every document is measured once and shrinks to the
list of rules that reject it; documents with the same list are counted together, and all effects follow from these few
counts.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("words", "mean_word_length", "word_character_share", "distinct_word_share", "repeated_line_share")


def measure_texts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The measures of every text, NULL counting as empty; a measure whose divisor is 0 is 0.

    Words are longest runs of letters and digits of any script.  Shares are those of characters that lie in words, of words that
    differ (in lower case), and of lines with a word that equal an earlier one.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    rows = documents.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("text", F.expr(r"regexp_extract_all(text, '[\\p{L}\\p{N}]+', 0)").alias("words"),
                       F.expr(r"filter(split(text, '\n'), line -> line rlike '[\\p{L}\\p{N}]')").alias("lines"))
    words, characters, lines = F.size("words"), F.length(F.array_join("words", "")), F.size("lines")
    different = F.size(F.array_distinct(F.transform("words", F.lower)))
    values = (words.cast("double"), share(characters, words), share(characters, F.length("text")), share(different, words),
              share(lines - F.size(F.array_distinct("lines")), lines))
    return rows.select(F.inline(F.array(F.struct(*[v.alias(name) for name, v in zip(MEASURES, values)]))))


def policy_effects(documents: DataFrame, policies: DataFrame, text: str = "text") -> DataFrame:
    """For every rule: the documents it rejects, those that it alone rejects, and those that its version keeps.

    ``policies`` has a row per rule: ``rule_id``, ``version``, ``rule``, ``measure``, ``lowest`` and ``highest``.  An open end is NULL or
    NaN; a rule on an unknown measure rejects nothing.  Without a rule, its version would keep ``kept + rejected_alone``.
    The rules of all versions become part of the plan.
    """
    spark = documents.sparkSession
    rules = policies.select("rule_id", "version", "rule", "measure", "lowest", "highest").collect()
    result = "rule_id bigint, version string, rule string, rejected bigint, rejected_alone bigint, kept bigint"
    if not rules:
        return spark.createDataFrame([], result)
    limit = lambda x, open_end: open_end if x is None or math.isnan(x) else float(x)
    rejects = [F.when((F.col(r["measure"]) < limit(r["lowest"], -math.inf)) | (F.col(r["measure"]) > limit(r["highest"], math.inf)), i)
               for i, r in enumerate(rules) if r["measure"] in MEASURES]
    broken = F.array_compact(F.array(*rejects)).cast("array<int>") if rejects else F.array().cast("array<int>")
    counts = measure_texts(documents, text).select(broken.alias("broken")).groupBy("broken").agg(F.count(F.lit(1)).alias("n"))
    places = spark.createDataFrame([(i, r["rule_id"], r["version"], r["rule"], [j for j, x in enumerate(rules) if x["version"] == r["version"]])
                                    for i, r in enumerate(rules)], "place int, rule_id bigint, version string, rule string, peers array<int>")
    peers = F.size(F.array_intersect("broken", "peers"))
    hit = F.array_contains("broken", F.col("place"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    effects = counts.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(rules) - 1)))).join(places, "place").groupBy("place").agg(
        total(hit).alias("rejected"), total(hit & (peers == 1)).alias("rejected_alone"), total(peers == 0).alias("kept"))
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rejected", "rejected_alone", "kept")]
    return places.join(effects, "place", "left").select("rule_id", "version", "rule", *zero)
