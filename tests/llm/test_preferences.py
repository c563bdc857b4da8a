"""Tests for preference formatting against hand-computed records. All chat turns are synthetic."""

import random

import pytest

from bordereau.llm.preferences import ChatTemplate, format_preferences
from tests.books import to_frame
from tests.llm.corpora import with_clashing_columns

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
SHORT_TEMPLATE = ChatTemplate(
    "[", ":", end_marker="]", after_turn=" ", trained_role="a"
)

# conv_id -> (chosen turns, rejected turns, expected (prompt, chosen, rejected, usable)).
PREFERENCE_PAIRS = {
    1: (
        [
            (0, "u", "hi"),
            (1, "a", "yes"),
            (2, "u", "why"),
            (3, "a", "😀]"),
            (4, "u", "ok"),
        ],
        [
            (0, "u", "hi"),
            (1, "a", "yes"),
            (2, "u", "why"),
            (3, "a", "no"),
            (4, "u", "ok"),
        ],
        ("[u:hi] [a:yes] [u:why] ", "[a:😀]] [u:ok] ", "[a:no] [u:ok] ", True),
    ),
    2: ([(0, "u", "same")], [(0, "u", "same")] * 2, ("[u:same] ", "", "", False)),
    3: (
        [(0, "u", "q"), (1, "a", "more")],
        [(0, "u", "q")],
        ("[u:q] ", "[a:more] ", "", False),
    ),
    4: ([], [(0, "a", "alone")], ("", "", "[a:alone] ", False)),
    5: ([(0, "a", "x")], [(0, "u", "x")], ("", "[a:x] ", "[u:x] ", False)),
    None: (
        [(1, "a", "b"), (1, "a", "a"), (None, None, None)],
        [(1, "a", "a"), (None, None, "")],
        ("[unknown:] ", "[a:a] [a:b] ", "[a:a] ", True),
    ),
}


def side(spark, side_index):
    rows = [
        (conv_id, *turn)
        for conv_id, pair in PREFERENCE_PAIRS.items()
        for turn in pair[side_index]
    ]
    return with_clashing_columns(
        to_frame(spark, rows[::-1], TURN_SCHEMA), "side", "chosen", "piece"
    )


def trained(record, column):
    return [record[column][start:stop] for start, stop in record[f"{column}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_responses(spark):
    actual = format_preferences(
        side(spark, 0), side(spark, 1), SHORT_TEMPLATE
    ).collect()
    records = {row.conv_id: row for row in actual}
    assert len(actual) == len(PREFERENCE_PAIRS)
    for conv_id, (_, _, expected) in PREFERENCE_PAIRS.items():
        record = records[conv_id]
        assert (
            record.prompt,
            record.chosen,
            record.rejected,
            record.usable,
        ) == expected
    assert records[1].n_prompt_turns == 3
    assert (trained(records[1], "chosen"), trained(records[1], "rejected")) == (
        ["😀]]"],
        ["no]"],
    )
    assert trained(records[None], "chosen") == ["a]", "b]"]


def test_splits_long_conversation_into_chunks(spark):
    texts = [str(turn) for turn in range(24)] + ["long " * 300_000]
    chosen = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    rejected = [*chosen[:13], (1, 13, "assistant", "no")]
    turn_dfs = (to_frame(spark, rows, TURN_SCHEMA) for rows in (chosen, rejected))
    chunks = format_preferences(*turn_dfs, piece_turns=10).orderBy("piece").collect()
    rendered = [f"<|im_start|>assistant\n{text}<|im_end|>\n" for text in texts]
    assert [chunk.n_prompt_turns for chunk in chunks] == [10, 3, 0]
    assert "".join(chunk.prompt for chunk in chunks) == "".join(rendered[:13])
    assert "".join(chunk.chosen for chunk in chunks) == "".join(rendered[13:])
    assert trained(chunks[1], "rejected") == ["no<|im_end|>"]


def build_expected_pair(chosen, rejected):
    split_turn = min((turn for turn, _, _ in chosen ^ rejected), default=float("inf"))
    prompt = [row for row in sorted(chosen) if row[0] < split_turn]
    completions = [
        [row for row in sorted(rows) if row[0] >= split_turn]
        for rows in (chosen, rejected)
    ]
    texts = [
        "".join(f"[{role}:{text}] " for _, role, text in rows)
        for rows in (prompt, *completions)
    ]
    return texts, all(any(role == "a" for _, role, _ in rows) for rows in completions)


@pytest.mark.parametrize("piece_turns", [1024, 3])
def test_records_match_brute_force_for_any_chunk_size(spark, piece_turns):
    rng = random.Random(0)

    def sample_turns(count):
        return {
            (rng.randrange(-1, 6), rng.choice("ua"), rng.choice("xy"))
            for _ in range(count)
        }

    shared_turns = [sample_turns(1 + i % 7) for i in range(200)]
    pairs = [
        [shared | sample_turns(rng.randrange(3)) for _ in range(2)]
        for shared in shared_turns
    ]
    turn_dfs = (
        to_frame(
            spark,
            [(i, *row) for i, rows in enumerate(convs) for row in rows],
            TURN_SCHEMA,
        )
        for convs in zip(*pairs, strict=True)
    )
    actual = (
        format_preferences(*turn_dfs, SHORT_TEMPLATE, piece_turns)
        .orderBy("piece")
        .collect()
    )
    for i, pair in enumerate(pairs):
        chunks, (texts, usable) = [
            row for row in actual if row.conv_id == i
        ], build_expected_pair(*pair)
        columns = "prompt", "chosen", "rejected"
        assert ["".join(row[column] for row in chunks) for column in columns] == texts
        assert {row.usable for row in chunks} == {usable}


def test_empty_input_returns_no_records(spark):
    empty_df = to_frame(spark, [], TURN_SCHEMA)
    assert format_preferences(empty_df, empty_df).collect() == []
