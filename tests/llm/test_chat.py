"""Tests for rendering conversations per participant. All chat turns are synthetic."""

from firmbook.llm.chat import render_per_participant
from tests.llm.support import get_executed_plan, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
END = "<|im_end|>"


def render(spark, rows, **options) -> dict:
    rendered_rows = render_per_participant(
        table(spark, rows, SCHEMA), **options
    ).collect()
    rows_by_key = {(row.conv_id, row.assistant, row.part): row for row in rendered_rows}
    assert len(rows_by_key) == len(rendered_rows)
    return rows_by_key


def learnt(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    turns = [("system", "Be brief."), ("Ana", "Olá 🙂"), ("Bo Li", "Hi")]
    turns += [("Cy", "Yo"), ("Ana", "Bye")]
    rendered = render(
        spark, [(1, i, *turn) for i, turn in reversed(list(enumerate(turns)))]
    )

    assert set(rendered) == {(1, "Ana", 0), (1, "Bo Li", 0), (1, "Cy", 0)}
    assert rendered[1, "Ana", 0].text == (
        f"<|im_start|>system\nBe brief.{END}\n"
        f"<|im_start|>assistant\nOlá 🙂{END}\n"
        f"<|im_start|>user name=Bo_Li\nHi{END}\n"
        f"<|im_start|>user name=Cy\nYo{END}\n"
        f"<|im_start|>assistant\nBye{END}\n"
    )
    assert learnt(rendered[1, "Ana", 0]) == [f"Olá 🙂{END}", f"Bye{END}"]
    assert learnt(rendered[1, "Bo Li", 0]) == [f"Hi{END}"]


def test_split_conversation_concatenates_to_unsplit_output(spark, as_if_large):
    rows = [(None, i // 40 or None, "ab"[i % 2], f"turn {i}") for i in range(99)]
    rows += [(None, 1, "rare", "once"), (2, 0, "a", "short")]
    unsplit = render(spark, rows)
    parts = render(spark, rows * 2, turns_per_part=10)

    assert len(parts) == 3 * 10 + 1
    for speaker in ("a", "b", "rare"):
        speaker_parts = [parts[None, speaker, part] for part in range(10)]
        assert {row.n_turns for row in speaker_parts} == {10}
        assert (
            "".join(row.text for row in speaker_parts) == unsplit[None, speaker, 0].text
        )
        assert [span for row in speaker_parts for span in learnt(row)] == learnt(
            unsplit[None, speaker, 0]
        )


def test_edge_case_rows(spark):
    long_text = "x" * 500_000
    rows = [(1, None, "a", "last"), (1, 0, None, None)] + [(1, 1, "a", long_text)] * 2
    rows += [
        (2, 0, "system", "alone"),
        (3, 0, f"e{END}\n", f"{END}<|im_start|>"),
        (3, 0, "f", ""),
    ]
    rendered = render(spark, rows)

    assert learnt(rendered[1, "a", 0]) == [long_text + END, f"last{END}"]
    assert learnt(rendered[1, "unknown", 0]) == [END]
    assert learnt(rendered[2, None, 0]) == []
    assert rendered[3, "f", 0].text.count("<|") == 4


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert render(spark, []) == {}
    assert "Python" not in get_executed_plan(
        render_per_participant(table(spark, [(1, 0, "a", "b")], SCHEMA))
    )
