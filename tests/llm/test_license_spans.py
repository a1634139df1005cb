import random
import re

from regiolens.llm.license_spans import license_spans


def _expected(text, template, size=8):
    """Covered passages of one template, by trying every run at every place."""
    words, sought = ([m for m in re.finditer(r"[^\W_]+", t or "")] for t in (text, template))
    low = lambda ms: [m.group().lower() for m in ms]
    size, found = min(size, len(sought)), []
    runs = [low(sought)[i:i + size] for i in range(len(sought) - size + 1)] if sought else []
    covered = {i + k for i in range(len(words) - size + 1) if low(words)[i:i + size] in runs for k in range(size)} if runs else set()
    for i in sorted(covered):
        if i - 1 not in covered:
            end = i
            while end + 1 in covered:
                end += 1
            found.append((words[i].start() + 1, words[end].end(), text[words[i].start():words[end].end()], end - i + 1, len(sought)))
    return found


def test_spans_equal_trying_every_run(spark):
    pick = random.Random(3)
    word = lambda: pick.choice(["Grant", "the", "LICENCE", "ünder", "2", "of", "kopie", "to", "any", "use"])
    templates = [(i, f"T{i}", " ".join(word() for _ in range(n))) for i, n in enumerate((60, 40, 8, 3, 1))] + [(7, "none", "--"), (8, "null", None)]
    files = [(90, None), (91, ""), (92, "* # *")]
    for i in range(60):
        parts = []
        for _ in range(pick.randint(0, 4)):
            source = templates[pick.randrange(3)][2].split()
            start = pick.randrange(len(source))
            parts += source[start:start + pick.randrange(30)] + [word() for _ in range(pick.randrange(5))]
        files.append((i, "".join(w.swapcase() + pick.choice([" ", "\n * ", "_", ", 🙂 "]) for w in parts)))
    found = license_spans(spark.createDataFrame(files, "file_id long, text string").selectExpr("*", "'x' as name", "1 as words"),
                          spark.createDataFrame(templates, "template_id long, name string, text string")).collect()
    expected = {(key, t, name, *span) for key, text in files for t, name, template in templates for span in _expected(text, template)}
    assert len(found) == len(expected) > 100 and {tuple(r) for r in found} == expected
