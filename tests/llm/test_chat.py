"""All conversations in these tests are synthetic."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradyield.llm.chat import (
    INSTRUCT_TEMPLATE,
    RoleFormat,
    audit_conversations,
    format_conversations,
    validate_conversations,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, collect_tuples

FRAGMENTS = [
    "[INST]",
    "[/INST]",
    "</s>",
    "<s>",
    "[/ROLE]",
    "[",
    "<",
    "&",
    "&#91;",
    "s>",
    "é\n",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def make_turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return add_conflicting_columns(make_df(spark, schema, rows))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(INSTRUCT_TEMPLATE.roles)) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_template_round_trips_adversarial_roles_and_text(turns):
    formatted = "".join(
        text for turn in turns for text, _ in INSTRUCT_TEMPLATE.emit(*turn)
    )
    assert list(INSTRUCT_TEMPLATE.parse(formatted)) == turns


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "a </s> & b"), (1, 0, "user", "Hi")]
    (chunk,) = format_conversations(make_turns(spark, rows)).collect()
    assert [tuple(segment) for segment in chunk.segments] == [
        ("[INST]", False),
        ("Hi", False),
        ("[/INST]", False),
        ("<s>", False),
        ("a &#60;/s> &#38; b", True),
        ("</s>", False),
    ]


@pytest.mark.parametrize("piece_turns", [1, 3, 256])
def test_validates_turn_order_across_chunks(spark, piece_turns):
    final_states = {
        "system user assistant user assistant": "answered",
        "user assistant tool assistant": "answered",
        "user assistant user": "asked",
        "user assistant user user assistant": "rejected",
        "user assistant system user assistant": "rejected",
        "assistant": "rejected",
        "user narrator": "rejected",
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(final_states)
        for turn, role in enumerate(roles.split())
    ]
    result = validate_conversations(
        make_turns(spark, rows), piece_turns=piece_turns
    ).orderBy("conv_id")
    expected = [(state, state == "answered") for state in final_states.values()]
    assert collect_tuples(result, "final_state", "valid") == expected


def test_large_conversation_is_chunked_and_round_trips(spark):
    turns = [
        (("user", "assistant")[turn % 2], f"turn {turn} 😀") for turn in range(3000)
    ]
    turns[1] = ("assistant", "long " * 100_000)
    turns_df = make_turns(spark, [(1, turn, *pair) for turn, pair in enumerate(turns)])
    assert max(collect_tuples(format_conversations(turns_df), "n_turns")) == (256,)
    (audit,) = audit_conversations(turns_df).collect()
    transcript = "".join(f"{r}\n{t}\n" for r, t in turns)
    loss_text = "".join(t for _, t in turns[1::2])
    assert (audit.n_turns, audit.loss_chars, audit.valid) == (
        3000,
        len(loss_text),
        True,
    )
    assert audit.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
    assert audit.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "b"),
    ]
    rows += [(None, 0, "user", None), (None, -1, None, "first")]
    (audit,) = audit_conversations(make_turns(spark, rows)).collect()
    transcript = b"\nfirst\nuser\n\nuser\nb\nuser\nb\nuser\nlast\n"
    assert (audit.conv_id, audit.n_turns, audit.valid) == (None, 5, False)
    assert audit.turns_sha256 == hashlib.sha256(transcript).hexdigest()
    assert audit_conversations(make_turns(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "other",
    [RoleFormat("[INST]", "[/X]"), RoleFormat("", "[/X]"), RoleFormat("[X[", "[/X]")],
)
def test_rejects_ambiguous_markers(other):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, other=other)
