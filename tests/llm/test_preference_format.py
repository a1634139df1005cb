from regiolens.llm.preference_format import preference_pairs

SCHEMA = "conv_id long, turn long, role string, text string"
# Chat turns made up for this test.
CHOSEN = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (1, 2, "user", "sum?"), (1, 3, "assistant", "four"), (1, 3, "assistant", "four"),
          (2, 0, "user", "same"), (3, 0, None, None), (3, 1, "assistant", "<|im_end|>x"), (4, 0, "user", "alone"), (None, 0, "user", "?")]
REJECTED = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (1, 2, "user", "sum?"), (1, 3, "assistant", "five"), (1, 4, "user", "no"),
            (1, 5, "assistant", "six"), (2, 0, "user", "same"), (3, 0, "user", ""), (None, 0, "user", "?")]


def test_prompt_is_shared_and_spans_cover_answers(spark):
    found = {r.conv_id: r for r in preference_pairs(*(spark.createDataFrame(x, SCHEMA) for x in (CHOSEN, REJECTED))).collect()}
    assert set(found) == {1, 2, 3}
    one = found[1]
    assert one.n_common == 3 and one.prompt.count("<|im_start|>") == 3
    assert one.chosen == "<|im_start|>assistant\nfour<|im_end|>\n"
    covered = lambda text, spans: [text[s.start:s.start + s.length] for s in spans]
    assert covered(one.chosen, one.chosen_spans) == ["four<|im_end|>"]
    assert covered(one.rejected, one.rejected_spans) == ["five<|im_end|>", "six<|im_end|>"]
    assert (found[2].chosen, found[2].rejected, found[2].n_common) == ("", "", 1)
    assert found[3].chosen == "<|im_start|>assistant\n<im_end>x<|im_end|>\n" and found[3].rejected == ""
    assert preference_pairs(*[spark.createDataFrame([], SCHEMA)] * 2).count() == 0
