"""Tests that each participant gets a rendering whose loss mask covers exactly their own messages."""

from docktide.llm.chat import END, render_chat_perspectives
from tests import builders
from tests.llm import prose


def messages(spark, rows):
    """Build a DataFrame of chat messages. All conversations in this file are synthetic."""
    return builders.table(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )


def get_masked_spans(row) -> list[str]:
    return [row.text[start:end].removesuffix(END) for start, end in row.mask]


def test_renders_one_perspective_per_participant(spark, capsys):
    conversation = [
        ("system", "Be brief."),
        ("Ann", "Hi 😀"),
        ("Bo Li", "Hello"),
        ("Cy", "Hey"),
        ("Ann", "Bye"),
    ]
    df = messages(
        spark, [(1, turn, *message) for turn, message in enumerate(conversation)][::-1]
    )
    rendered = render_chat_perspectives(
        df.withColumnRenamed("role", "author"), speaker="author"
    )
    perspectives = {row.assistant: row for row in rendered.collect()}
    assert {name: get_masked_spans(row) for name, row in perspectives.items()} == {
        "Ann": ["Hi 😀", "Bye"],
        "Bo Li": ["Hello"],
        "Cy": ["Hey"],
    }
    assert perspectives["Ann"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert (perspectives["Cy"].messages, perspectives["Cy"].trained_chars) == (
        5,
        len(f"Hey{END}"),
    )
    rendered.explain()
    assert "Python" not in capsys.readouterr().out


def test_renders_edge_case_rows(spark):
    long_text = prose.text(1, 50_000)
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "z"),
        (1, 0, "a", "y"),
        (1, 0, "a", "y"),
    ]
    rows += [(1, 1, None, "who"), (1, 2, "a", None), (1, 3, "a", f"x{END}")]
    rows += [(2, 0, "system", "alone"), (None, 0, "b", long_text)]
    df = prose.with_conflicting_columns(messages(spark, rows)).selectExpr(
        "*", "1 AS shard", "2 AS n"
    )
    perspectives = {row.conv_id: row for row in render_chat_perspectives(df).collect()}
    assert {
        conv_id: get_masked_spans(row) for conv_id, row in perspectives.items()
    } == {
        1: ["y", "z", "", "x< |im_end|>", "last"],
        None: [long_text],
    }
    assert "<|im_start|>user\nwho" in perspectives[1].text
    assert render_chat_perspectives(messages(spark, [])).isEmpty()


def test_splits_long_conversation_into_bounded_chunks_without_data_loss(spark):
    rows = [(1, turn, "abc"[turn % 3], f"in order {turn}") for turn in range(95)]
    rows += [
        (None, turn, "ab"[n % 2], f"tied {turn} {n}")
        for turn in (3, None)
        for n in range(150)
    ]
    rows += [(2, 1000 * turn, "a", f"sparse {turn}") for turn in range(5)]
    chunks = render_chat_perspectives(messages(spark, rows), max_messages=10).collect()
    assert max(row.messages for row in chunks) <= 35
    assert sorted(text for row in chunks for text in get_masked_spans(row)) == sorted(
        row[3] for row in rows
    )
    assert {row.first_turn for row in chunks if row.conv_id == 1} == set(
        range(0, 95, 10)
    )
    assert [row.messages for row in chunks if row.conv_id == 2] == [5]
