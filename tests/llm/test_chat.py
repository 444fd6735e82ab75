"""Test chat windowing against a pure-Python reference. All conversations are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgerleaf.llm.chat import TokenBudget, ChatTemplate, format_conversations
from ledgerleaf.operators.skew import SLICE_COL
from tests.llm.support import (
    CONVERSATIONS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    add_conflicting_columns,
)
from tests.support import get_hash_shuffle_keys, get_physical_plan, collect_sorted_rows

CONVERSATIONS_WITH_COUNTS_SCHEMA = CONVERSATIONS_SCHEMA.append(
    pa.field("exact", pa.int64())
)
TEMPLATE = ChatTemplate()


def reference_windows(turns, budget):
    """Split ``(role, text, tokens)`` turns into windows of ``(repeated_turns, new_turns)``."""
    system_turns = turns[:1] if turns[0][0] == "system" else []
    windows, offset, last_section = [], 0, None

    def count_tokens(selected_turns):
        return sum(tokens + 4 for _, _, tokens in selected_turns)

    for i, turn in enumerate(turns):
        section = offset // (32 * budget.max_tokens)
        fits_budget = (
            windows
            and count_tokens([*windows[-1][0], *windows[-1][1], turn])
            <= budget.max_tokens
        )
        if section == last_section and (fits_budget or i == len(system_turns)):
            windows[-1][1].append(turn)
        else:
            system_prefix = system_turns[:i]
            history = turns[max(len(system_turns), i - budget.history_turns) : i]
            history_budget = min(
                budget.history_tokens,
                budget.max_tokens - count_tokens([*system_prefix, turn]),
            )
            while history and count_tokens(history) > history_budget:
                history = history[1:]
            windows.append((system_prefix + history, [turn]))
        offset = offset + count_tokens([turn])
        last_section = section
    return windows


def collect_windows(windows_df):
    text = col("text")
    loss_text = TEMPLATE.loss_text(text, col("loss_spans")).alias("loss")
    turns = TEMPLATE.parse(text).alias("turns")
    return collect_sorted_rows(
        windows_df, "conv_id", "first_turn", "n_repeated", "n_tokens", turns, loss_text
    )


def generate_turns():
    rng, rows = random.Random(1), []
    for conv_id, length in enumerate([1, 1, 2, 2, 3, 5, 8, 9, 30, 700]):
        for turn in range(length):
            role = (
                "system"
                if turn == 0 and conv_id % 2
                else rng.choice(["user", "assistant"])
            )
            tokens = rng.choice([0, 3, 3, 8, 20, 70])
            rows.append((conv_id, turn, role, f"{conv_id}é{turn}", tokens))
    return rng.sample(rows, len(rows))


def expected_windows(rows, budget):
    conversations, expected = defaultdict(list), []
    for conv_id, _, *turn in sorted(rows):
        conversations[conv_id].append(tuple(turn))
    for conv_id, turns in conversations.items():
        first_turn = 1
        for repeated_turns, new_turns in reference_windows(turns, budget):
            window_turns = tuple(turn[:2] for turn in repeated_turns + new_turns)
            tokens = sum(turn[2] + 4 for turn in repeated_turns + new_turns)
            loss_text = "".join(
                text for role, text, _ in new_turns if role == "assistant"
            )
            expected.append(
                (
                    conv_id,
                    first_turn,
                    len(repeated_turns),
                    tokens,
                    window_turns,
                    loss_text,
                )
            )
            first_turn += len(new_turns)
    return expected


@pytest.mark.parametrize("budget", [TokenBudget(60, 2, 25), TokenBudget(40, 0, 0)])
def test_windows_match_reference(spark, budget):
    rows = generate_turns()
    windows_df = format_conversations(
        create_df(spark, rows, CONVERSATIONS_WITH_COUNTS_SCHEMA),
        budget=budget,
        tokens_col="exact",
    )
    assert collect_windows(windows_df) == expected_windows(rows, budget)
    assert get_hash_shuffle_keys(windows_df) == [["conv_id"]]
    assert "Python" not in get_physical_plan(
        windows_df
    ) and "Arrow" not in get_physical_plan(windows_df)


def test_slicing_skewed_conversation_preserves_windows(spark, cluster_plans):
    rows = generate_turns()
    budget = TokenBudget(60, 3, 40)
    windows_df = format_conversations(
        create_df(spark, rows, CONVERSATIONS_WITH_COUNTS_SCHEMA),
        budget=budget,
        tokens_col="exact",
    )
    assert collect_windows(windows_df) == expected_windows(rows, budget)
    assert ["conv_id", SLICE_COL] in get_hash_shuffle_keys(windows_df)


def test_masks_repeated_assistant_turn_and_retains_system_turn(spark):
    turns = [
        ("system", "S"),
        ("user", "Q"),
        ("assistant", "A"),
        ("user", "R"),
        ("assistant", "B"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    windows_df = format_conversations(
        create_df(spark, rows, CONVERSATIONS_SCHEMA), budget=TokenBudget(20, 2, 10)
    )
    rendered = [f"<s>[INST]{role}[/INST]{text}</s>" for role, text in turns]
    first_text = "".join(rendered[:4])
    second_text = "".join([rendered[0], *rendered[2:]])
    assert collect_sorted_rows(windows_df) == [
        (
            1,
            1,
            4,
            0,
            20,
            False,
            first_text,
            ((first_text.index("A"), first_text.index("A") + 1),),
        ),
        (
            1,
            5,
            4,
            3,
            20,
            False,
            second_text,
            ((second_text.index("B"), second_text.index("B") + 1),),
        ),
    ]


def test_arbitrary_text_round_trips_without_turn_injection(spark):
    rng = random.Random(2)
    fragments = [
        *TEMPLATE.control_strings,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "🎁",
        "$1",
    ]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=6)) for _ in range(300)]
    rows = [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)]
    windows_df = format_conversations(create_df(spark, rows, CONVERSATIONS_SCHEMA))
    assert [row[-2:] for row in collect_windows(windows_df)] == [
        ((("assistant", text or ""),), text or "") for text in texts
    ]
    for conv_id, over_budget, text in collect_sorted_rows(
        windows_df, "conv_id", "over_budget", "text"
    ):
        body = text.removeprefix("<s>[INST]assistant[/INST]").removesuffix("</s>")
        assert not any(control in body for control in TEMPLATE.control_strings)
        assert over_budget == (len(texts[conv_id] or "") > 10_000)


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 1, None, None), (1, 1, None, None), (None, 0, "</s>", "no id")]
    windows_df = format_conversations(
        add_conflicting_columns(create_df(spark, rows, CONVERSATIONS_SCHEMA))
    )
    assert {row[0]: row[4] for row in collect_windows(windows_df)} == {
        1: (("user", "a"), ("user", "b"), ("", ""), ("", ""), ("user", "last")),
        None: (("</s>", "no id"),),
    }
    assert (
        collect_sorted_rows(
            format_conversations(create_df(spark, [], CONVERSATIONS_SCHEMA))
        )
        == []
    )


@pytest.mark.parametrize("markers", ["### <t> <e>", "<a> <a> <e>", "| <t> <e>"])
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers.split())
