"""Chat formatting: conversation turns become one training string with a loss mask.

The template wraps each run of turns by one role in ``<|im_start|>role\\n`` and
``<|im_end|>\\n``; adjacent turns of the same role share one wrapping and are
parted by ``<|im_next|>``. Inside texts and roles ``<|`` is written ``<||``, so no
text can forge a control string and every turn can be read back exactly.

Everything is a Spark expression: turns are collected per conversation, sorted
as structs and joined with array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    return F.replace(_escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return _unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` is an array of (text, trained): joined in order, the texts are the
    formatted conversation, and ``trained`` is its loss mask, true exactly on the
    texts of the assistant.

    Turns are ordered by turn, then role, then text (NULLs first), and repeated
    rows stay repeated turns. A NULL text or role counts as empty; rows with a
    NULL conv_id form one conversation. No rows give no conversations.
    """
    collected = (turns
                 .select("conv_id", F.struct(
                     F.col("turn"), _escape_role(F.col("role")).alias("role"),
                     _escape(F.col("text")).alias("text")).alias("said"))
                 .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))

    def pieces(turn: Column, i: Column) -> Column:
        previous = F.get(F.col("said"), i - 1)["role"]
        opening = F.concat(F.lit(START), turn["role"], F.lit("\n"))
        lead = (F.when(i == 0, opening)
                .when(previous == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(END), opening)))
        return F.array(_segment(lead, F.lit(False)),
                       _segment(turn["text"], turn["role"] == TRAINED_ROLE))

    return collected.select("conv_id", F.concat(
        F.flatten(F.transform("said", pieces)),
        F.array(_segment(F.lit(END), F.lit(False)))).alias("segments"))


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def formatted_text(segments: str = "segments") -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]),
                                    lambda s: _unescape(s["text"])), "")


def parsed_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted string holds."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    headed = F.transform(blocks, lambda b: F.split(b, "\n", 2))

    def turns(block: Column) -> Column:
        body = F.left(block[1], F.char_length(block[1]) - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda text: F.struct(
            _unescape_role(block[0]).alias("role"), _unescape(text).alias("text")))

    return F.flatten(F.transform(headed, turns))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation says and trains on.

    Turn count and digest come from parsing the formatted string, the loss
    figures from the mask; both equal those of the input turns.
    """
    return (formatted
            .select("conv_id", formatted_text().alias("formatted"), trained_text().alias("trained"))
            .select("conv_id", parsed_turns(F.col("formatted")).alias("turns"), "formatted", "trained")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.char_length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
