"""Column expressions for formatting and parsing conversations with the chat template.

    <|start|>user<|message|>Hello<|end|><|start|>assistant<|message|>Hi<|end|>

A control string inside a role or text is escaped with a backslash after its first character. One that already
has backslashes there gets another, which makes escaping reversible and leaves all other text unchanged.
"""

import codecs
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"

# This template's markers, plus the special tokens of common tokenizers.
CONTROL_STRINGS = (
    START,
    MESSAGE,
    END,
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)


def _control_prefix_pattern() -> str:
    """Build a regex that captures the first character of a control string, even if backslashes follow it."""
    suffixes_by_prefix = {token[0]: [] for token in CONTROL_STRINGS}
    for token in CONTROL_STRINGS:
        suffixes_by_prefix[token[0]].append(re.escape(token[1:]))
    return (
        "("
        + "|".join(
            rf"{re.escape(prefix)}(?=\\*+(?:{'|'.join(suffixes)}))"
            for prefix, suffixes in suffixes_by_prefix.items()
        )
        + ")"
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern() + r"\\", "$1")


def turn_header(role: Column) -> Column:
    """Build a turn's header. A full turn is this header, the escaped text and `END`."""
    return F.concat(F.lit(START), escape(role), F.lit(MESSAGE))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with its unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, MESSAGE, 1)
        text = F.substring_index(F.substring_index(turn, MESSAGE, -1), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(START)), ""), parse_turn
    )


def extract_loss_mask_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask.

    Spans are sliced from a single UTF-32 copy, because locating a code point in UTF-8 requires a linear scan.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(utf32, 4 * span.start + 1, 4 * (span.end - span.start))
        # The decoder strips one byte order mark, so prepend one to preserve a leading BOM in the text.
        return unescape(
            F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")
        )

    encoded_array = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        encoded_array,
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )[0]
