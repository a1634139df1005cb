"""Passages of files that repeat the text of licence templates, for review."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 8
TEMPLATE_CHARACTERS = 20_000_000  # of templates that are looked for in one pass over the files
WORD = re.compile(r"[^\W_]+")
SPANS = ("template_id long, name string, first_char int, last_char int, excerpt string, words int, template_words int")


def template_runs(templates: list[tuple[int, str, str]], run_words: int) -> dict[int, dict[tuple[str, ...], list[int]]]:
    """For each run length, the places in ``templates`` that hold a run of successive words."""
    runs: dict[int, dict[tuple[str, ...], list[int]]] = {}
    for place, (*_, text) in enumerate(templates):
        words = [w.lower() for w in WORD.findall(text)]
        size = min(run_words, len(words))
        for run in set(zip(*(words[i:] for i in range(size)))):
            runs.setdefault(size, {}).setdefault(run, []).append(place)
    return runs


def covered_spans(text: str, runs: dict[int, dict[tuple[str, ...], list[int]]]) -> list[tuple[int, int, int, int]]:
    """Template, start, end and number of words of every longest covered passage."""
    found, open_spans = [], {}
    places = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in places]
    hits = sorted((i, i + size, template) for size, known in runs.items()
                  for i, run in enumerate(zip(*(words[k:] for k in range(size)))) for template in known.get(run, ()))
    for first, end, template in hits:
        span = open_spans.get(template)
        if span and first <= span[1]:
            span[1] = max(span[1], end)
        else:
            open_spans[template] = span = [first, end]
            found.append((template, span))
    return [(template, places[a][0], places[b - 1][1], b - a) for template, (a, b) in found]


def license_spans(files: DataFrame, templates: DataFrame, key: str = "file_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """One row per file, template and passage of the file that repeats the template.

    Words are longest runs of letters and digits, compared in lower case; everything else only separates them.  A
    word is covered if it lies in ``run_words`` successive words that also follow each other in the template, or in all
    words of a shorter template; a passage is a longest run of covered words.  Its first and last character are counted from 1,
    ``excerpt`` is the text between them.  Templates are judged apart, so passages may overlap.  Texts that are NULL or have no word
    give no rows, and neither do such templates.  Templates are looked for a bounded part at a time.
    """
    spark, kind = files.sparkSession, files.schema[key].dataType.simpleString()
    sought = templates.where("text is not null").select("template_id", "name", "text")
    parts = int(sought.agg(F.ceil(F.sum(F.length("text")) / TEMPLATE_CHARACTERS)).first()[0] or 1)
    result = spark.createDataFrame([], f"{key} {kind}, {SPANS}")
    for part in range(parts):
        rows = [tuple(r) for r in sought.where(F.pmod(F.xxhash64("template_id"), F.lit(parts)) == part).collect()]
        sizes = [len(WORD.findall(r[2])) for r in rows]
        shared = spark.sparkContext.broadcast(([r[:2] for r in rows], sizes, template_runs(rows, run_words)))

        def scan(batches, shared=shared):
            names, sizes, runs = shared.value
            for batch in batches:
                found = [(row, *names[t], a + 1, b, text[a:b], n, sizes[t]) for row, text in enumerate(batch.column(1).to_pylist()) if text
                         for t, a, b, n in covered_spans(text, runs)]
                columns = list(zip(*found)) or [[]] * 8
                types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int32(), pa.int32()]
                yield pa.record_batch([batch.column(0).take(pa.array(columns[0], pa.int64())),
                                       *(pa.array(c, t) for c, t in zip(columns[1:], types))], [key, *(x.split()[0] for x in SPANS.split(", "))])

        result = result.union(files.select(key, F.col(text).cast("string")).mapInArrow(scan, f"{key} {kind}, {SPANS}"))
    return result
