"""Example-based and round-trip tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

from random import Random

from eventknit.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_to_parts,
)
from tests.llm.support import table

TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>, start string, segment string"


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Voilà <"},
        {"type": None, "text": "|image|>"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.01},
        {"type": "audio", "seconds": float("inf")},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "ok"},
        {"type": "video"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (row,) = format_conversations(table(spark, TURN_SCHEMA, rows)).collect()
    assert row.text == (
        "<|im_start|>user\nVoilà <\\|image|><|image|><|audio|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>ok<|attachment|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [(item.kind, item.uri, item.n_tokens) for item in row.attachments] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 26),
        ("audio", None, 1),
        ("document", "c.pdf", 512),
        ("attachment", None, 1),
    ]
    assert all(
        row.text.startswith(f"<|{item.kind}|>", item.start) for item in row.attachments
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "ok"
    ]
    assert row.n_tokens == 3 * 5 + 4 + 543


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|newline|>",
        "é\U0001f600",
        "$1",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["assistant", "assistant", "user", None]
    turns = [
        (n, rng.choice([*roles, fuzz_text()]), fuzz_text() or None)
        for n in range(-5, 700)
    ]
    turns += [
        (700, "assistant", "a"),
        (700, "assistant", "a"),
        (700, "user", "é" * 500_000),
    ]
    turns += [(None, "assistant", "last")]
    rows = [(None, *turn) for turn in rng.sample(turns, len(turns))]
    input_df = table(spark, "conv_id long, turn long, role string, text string", rows)
    segments_df = format_conversations(
        input_df.withColumn("parts", text_to_parts("text"))
    ).select("segment", parse_turns("text"), extract_loss_text("text", "loss_spans"))
    _, parsed_segments, loss_texts = zip(*sorted(segments_df.collect()))
    assert max(map(len, parsed_segments)) == 256
    assert [tuple(turn) for segment in parsed_segments for turn in segment] == [
        (role or "", text or "") for _, role, text in turns
    ]
    assert "".join(loss_texts) == "".join(
        text or "" for _, role, text in turns if role == "assistant"
    )


def test_segment_size_limit_holds_with_duplicate_turn_numbers(spark):
    turns = [(n % 3, "assistant", f"text {n % 40}") for n in range(300)]
    rows = [(None, *turn) for turn in turns] + [
        (1, n, "user", "hello") for n in range(8)
    ]
    input_df = table(spark, "conv_id long, turn long, role string, text string", rows)
    input_df = input_df.withColumn("parts", text_to_parts("text"))
    formatted_df = format_conversations(input_df, turns_per_segment=8).orderBy(
        "conv_id", "segment"
    )
    *split_segments, control_segment = formatted_df.select(
        "n_turns", parse_turns("text").alias("turns")
    ).collect()
    assert (
        control_segment.n_turns
        == max(segment.n_turns for segment in split_segments)
        == 8
    )
    parsed_turns = [tuple(turn) for segment in split_segments for turn in segment.turns]
    assert parsed_turns == [(role, text) for _, role, text in sorted(turns)]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, tmp_path, capsys):
    table(spark, TURN_SCHEMA, []).write.parquet(str(tmp_path / "turns"))
    formatted_df = format_conversations(spark.read.parquet(str(tmp_path / "turns")))
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert formatted_df.isEmpty()
