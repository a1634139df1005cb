"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger keeps the measurements
and one bit per failed rule, so a policy, which is a named and versioned choice of
rules, is a bit mask: applying it, comparing versions and asking what a single
rule costs need no second look at the texts.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rule name -> condition under which a document fails it.  A rule's bit is its place here: add new ones at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
}

#: Policy name -> its rules.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "prose-1": ["few_words", "repeated_words", "many_symbols", "odd_word_length", "repeated_lines"],
}

_SPACE = "[ \\\\t-\\\\r]+"
#: Hashes of all windows of three words.
_WINDOWS = "transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2]))"
#: First words of the windows that occur more than once: neighbours in sorted order that are equal.
_REPEATED = """
    flatten(transform(array(sort_array(transform(windows, (w, i) -> struct(w, i)))), sorted ->
        sort_array(transform(
            filter(sorted, (x, k) -> x.w <=> get(sorted, k - 1).w or x.w <=> get(sorted, k + 1).w),
            x -> x.i))))"""
#: Words that lie in one of them at least.
_COVERED = """
    aggregate(repeated, struct(0L as n, 0 as end),
              (seen, i) -> struct(seen.n + i + 3 - greatest(seen.end, i) as n, i + 3 as end), seen -> seen.n)"""


def quality_ledger(documents: DataFrame, key: str = "doc_id", text: str = "text", rules: dict[str, str] = RULES) -> DataFrame:
    """One row per document: the key, its measurements and ``failed_bits``.

    Words are parted by ASCII white space.  ``word_chars`` counts their characters,
    ``n_symbols`` the characters ``# * $ % & | < >``, ``n_lines`` the lines with a
    word, ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the
    words in three-word windows that the text holds twice or more.  A null text has
    no words.

    The measurements leave through a generator, which filters on them cannot pass: so
    Spark takes them once for each text, whatever a policy asks of the ledger.
    """
    measured = (documents.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
                .withColumn("words", F.expr(f"filter(split(text, '{_SPACE}'), w -> w != '')"))
                .withColumn("lines", F.expr("filter(split(text, '\\n'), l -> l rlike '[^ \\\\t-\\\\r]')"))
                .withColumn("windows", F.expr(f"if(size(words) < 3, cast(array() as array<bigint>), {_WINDOWS})"))
                .withColumn("repeated", F.expr("if(size(array_distinct(windows)) = size(windows), "
                                               f"cast(array() as array<int>), {_REPEATED})"))
                .select("key", F.inline(F.array(F.struct(
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    F.expr(_COVERED).alias("n_repeat_words"))))))
    bits = " | ".join(f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(rules.values()))
    return measured.withColumn("failed_bits", F.expr(bits)).withColumnRenamed("key", key)


def policy_mask(policy: str, policies: dict[str, list[str]] = POLICIES, rules: dict[str, str] = RULES) -> int:
    """The bits of the policy's rules."""
    return sum(1 << list(rules).index(name) for name in policies[policy])


def passes(policy: str, policies: dict[str, list[str]] = POLICIES, rules: dict[str, str] = RULES):
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policy, policies, rules))) == 0


def ablation(ledger: DataFrame, policies: dict[str, list[str]] = POLICIES, rules: dict[str, str] = RULES) -> DataFrame:
    """What each rule does in each policy: documents that fail it, and those that fail nothing else.

    The latter would be kept if the policy dropped the rule.  The ledger shrinks to one
    row for each combination of failures before anything else happens.
    """
    patterns = ledger.groupBy("failed_bits").agg(F.count("*").alias("n"))
    rows = [(policy, name, policy_mask(policy, policies, rules), 1 << list(rules).index(name))
            for policy, names in policies.items() for name in names]
    choices = F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(m).cast("long").alias("mask"),
                                 F.lit(b).cast("long").alias("bit")) for p, r, m, b in rows])
    failed = F.col("failed_bits").bitwiseAND(F.col("choice.mask"))
    return (patterns.withColumn("choice", F.explode(choices)).groupBy("choice.policy", "choice.rule").agg(
        F.sum(F.when(failed.bitwiseAND(F.col("choice.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(failed == F.col("choice.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))
