"""Tests for rendering a chat from each participant's perspective. All turns are synthetic."""

from tests.llm.corpus import with_conflicting_columns
from tests.rows import create_df, get_max_partition_rows, values
from tideline.llm import queries
from tideline.llm.chat import ChatTemplate, rotate_perspectives
from tideline.llm.tables import CONVERSATIONS

SHORT = ChatTemplate("<s>", "<e>")


def run_rotate_perspectives(spark, turns, **options):
    turns_df = with_conflicting_columns(create_df(spark, CONVERSATIONS.schema, turns))
    return rotate_perspectives(turns_df, template=SHORT, **options)


def get_loss_span_texts(example) -> list[str]:
    return [example.text[span.start : span.stop] for span in example.loss_spans]


def test_renders_one_example_per_participant(spark):
    turns = [
        (2, "bo", "Hi 🙂"),
        (0, "system", "Be kind"),
        (1, "ann", "Olá"),
        (3, "cy", "Yo"),
    ]
    examples = run_rotate_perspectives(
        spark, [(7, *turn) for turn in (*turns, (4, "ann", "Bye"))]
    ).collect()
    by_assistant = {example.assistant: example for example in examples}
    assert by_assistant["ann"].text == (
        "<s>system\nBe kind<e>\n<s>assistant\nOlá<e>\n<s>user name=bo\nHi 🙂<e>\n"
        "<s>user name=cy\nYo<e>\n<s>assistant\nBye<e>\n"
    )
    assert {
        name: get_loss_span_texts(example) for name, example in by_assistant.items()
    } == {
        "ann": ["Olá<e>", "Bye<e>"],
        "bo": ["Hi 🙂<e>"],
        "cy": ["Yo<e>"],
    }
    assert {
        (example.conv_id, example.part, example.n_turns) for example in examples
    } == {(7, 0, 5)}


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (None, "ann", "last"),
        (1, "ann", None),
        (1, None, "<e><s>x"),
        (0, "ann", "b"),
    ]
    turns += [(0, "ann", "a"), (0, "ann", "a")]
    (example,) = run_rotate_perspectives(
        spark, [(None, *turn) for turn in turns] + [(2, 0, "system", "")]
    ).collect()
    assert example.conv_id is None
    assert get_loss_span_texts(example) == ["a<e>", "b<e>", "<e>", "last<e>"]
    assert "<s>user name=unknown\n< e>< s>x<e>\n" in example.text


def test_handles_long_turn_and_empty_input(spark):
    (example,) = run_rotate_perspectives(
        spark, [(1, 0, "ann", "la " * 500_000)]
    ).collect()
    assert get_loss_span_texts(example) == ["la " * 500_000 + "<e>"]
    assert run_rotate_perspectives(spark, []).isEmpty()


def test_many_turns_stay_in_one_example_with_system_prompt(spark):
    turns = [(1, n, "ann" if n % 2 else "bo", str(n)) for n in range(1, 5_001)]
    examples = (
        run_rotate_perspectives(spark, [(1, 0, "system", "Be kind"), *turns])
        .orderBy("assistant")
        .collect()
    )
    assert [(e.assistant, e.part, e.n_turns) for e in examples] == [
        (name, 0, 5_001) for name in ("ann", "bo")
    ]
    assert examples[1].text.startswith(
        "<s>system\nBe kind<e>\n<s>user name=ann\n1<e>\n"
    )
    assert get_loss_span_texts(examples[1]) == [f"{n}<e>" for n in range(2, 5_001, 2)]


def test_parts_concatenate_to_full_conversation_per_participant(strained):
    # Synthetic data: two participants speak only at one end, and some runs have no participant.
    messages = [
        ("system", "Be kind"),
        ("ann", "Olá"),
        *[("bo", "🙂" * 9)] * 5,
        ("bo", "la " * 200),
    ]
    messages += [
        *[("system", "Go on")] * 12,
        *[(None, "Hm")] * 12,
        ("cy", "Yo"),
        ("cy", "Bye"),
    ]
    turns = [(1, n, *turn) for n, turn in enumerate(messages)]
    unrelated_turns = [(0, n, "di", "Hey") for n in range(9)]
    examples = (
        run_rotate_perspectives(strained, unrelated_turns + turns, max_bytes=100)
        .where("conv_id = 1")
        .collect()
    )
    assert {example.assistant for example in examples} == {"ann", "bo", "cy"}
    for name in ("ann", "bo", "cy"):
        parts = sorted(
            (e for e in examples if e.assistant == name), key=lambda e: e.part
        )
        roles = {name: "assistant", "system": "system", None: "user name=unknown"}
        expected_turns = [
            f"<s>{roles.get(speaker, f'user name={speaker}')}\n{text}<e>\n"
            for speaker, text in messages
        ]
        assert len(parts) > 5 and [part.part for part in parts] == list(
            range(len(parts))
        )
        assert "".join(part.text for part in parts) == "".join(expected_turns)
        expected_spans = [f"{text}<e>" for speaker, text in messages if speaker == name]
        assert [
            content for part in parts for content in get_loss_span_texts(part)
        ] == expected_spans


def test_large_conversation_is_split_across_partitions(wide):
    turns = [(None, n // 3, f"speaker {n % 3}", f"{n:03}") for n in range(900)]
    six_turn_bytes = 6 * len("<s>user name=speaker 0\n000<e>\n")
    examples_df = run_rotate_perspectives(
        wide, turns + turns[:50] + [(1, 0, "ann", "short")], max_bytes=six_turn_bytes
    )
    parts = examples_df.where("conv_id IS NULL").collect()
    assert {
        (part.part, part.assistant, *get_loss_span_texts(part)) for part in parts
    } == {
        (n // 6, f"speaker {n % 3}", f"{n:03}<e>", f"{n + 3:03}<e>")
        for n in range(900)
        if n % 6 < 3
    }
    assert get_max_partition_rows(examples_df) < len(parts) / 5


def test_each_non_system_sample_turn_has_exactly_one_loss_span(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    examples = queries.chat_perspectives(spark, sf_dir).collect()
    turns_df = CONVERSATIONS.read(spark, sf_dir).where("role <> 'system'").distinct()
    actual = [
        (e.conv_id, e.assistant, content)
        for e in examples
        for content in get_loss_span_texts(e)
    ]
    assert sorted(actual) == values(
        turns_df, "conv_id", "role", "concat(text, '<|im_end|>')"
    )
