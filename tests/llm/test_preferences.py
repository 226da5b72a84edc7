"""Test preference pairs against a pure-Python reference. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest

from ratingspark.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id bigint, side string, turn bigint, role string, text string"


def test_pair_matches_hand_computed_output(spark):
    shared = [(0, "user", "Hi"), (1, "assistant", "Yes?"), (2, "user", "2+2")]
    answers = {"chosen": (3, "assistant", "4"), "rejected": (3, "assistant", "22")}
    rows = [
        (1, side, *turn)
        for side, answer in answers.items()
        for turn in (*shared, answer)
    ]
    template = ChatTemplate(open="[", after_role="] ", close="#", separator="\n")
    (pair,) = format_preferences(
        spark.createDataFrame(rows, TURNS_SCHEMA), template
    ).collect()
    assert pair.prompt == "[user] Hi#\n[assistant] Yes?#\n[user] 2+2#\n"
    assert (pair.chosen, pair.chosen_spans) == ("[assistant] 4#\n", [(12, 14)])
    assert (pair.rejected, pair.rejected_spans) == ("[assistant] 22#\n", [(12, 15)])
    assert pair.trainable and pair.n_prompt_turns == 3


def make_edge_case_pairs():
    rng = random.Random(6)
    rows = [(None, "chosen", 0, "user", "x"), (1, None, 0, "user", "x")]
    roles = ["user", "assistant", "assistant", None]
    texts = [None, "", "é😀", "a", "<|im_end|>"]
    for conv_id in range(120):
        edge_case_indices = rng.choices([None, 2, -4], k=rng.randrange(2))
        for turn_idx in [*range(rng.randrange(9)), *edge_case_indices]:
            turn = turn_idx, rng.choice(roles), rng.choice(texts)
            rejected_turn = (
                turn if rng.random() < 0.8 else (turn_idx, "assistant", "other")
            )
            rows += [(conv_id, "chosen", *turn)] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
            rows += [(conv_id, "rejected", *rejected_turn)] * (conv_id != 7)
    return [*rows, (500, "chosen", 0, "assistant", "long " * 200_000)]


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in turns)


@pytest.mark.parametrize("section_turns", [2, 1024])
def test_edge_case_pairs_match_reference_across_section_sizes(spark, section_turns):
    rows, expected = make_edge_case_pairs(), {}
    for conv_id, side, turn_idx, role, text in rows[2:]:
        sides = expected.setdefault(conv_id, {"chosen": set(), "rejected": set()})
        sides[side].add(
            (10**9 if turn_idx is None else turn_idx, role or "unknown", text or "")
        )
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS prompt", "'x' AS section"
    )
    result = (
        format_preferences(turns, section_turns=section_turns)
        .orderBy("section")
        .collect()
    )
    assert {row.conv_id for row in result} == set(expected)
    for conv_id, sides in expected.items():
        sections = [row for row in result if row.conv_id == conv_id]
        turn_pairs = zip(*map(sorted, sides.values()))
        prompt = [
            turn for turn, _ in takewhile(lambda pair: pair[0] == pair[1], turn_pairs)
        ]
        assert "".join(row.prompt for row in sections) == render(prompt)
        for side, side_turns in sides.items():
            completion = sorted(side_turns)[len(prompt) :]
            assert "".join(row[side] for row in sections) == render(completion)
            span_texts = [
                row[side][a:b] for row in sections for a, b in row[f"{side}_spans"]
            ]
            assert span_texts == [
                f"{text}<|im_end|>"
                for _, role, text in completion
                if role == "assistant"
            ]


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0
