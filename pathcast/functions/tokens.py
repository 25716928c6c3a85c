"""Tokenizers of the word model.

Both cut a text into lines at LF, CRLF or CR (a final terminator adds no
line), then split each line at single separator characters, so a leading or
doubled separator gives an empty token that counts. Case and punctuation stay.

* ``space`` (training): an empty line gives one empty token; trailing spaces
  are dropped; a line of only spaces gives no token; tabs stay inside tokens.
* ``whitespace`` (classification): empty lines are dropped; trailing white
  space is dropped; the line is split at every white-space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWLINE = r"\r\n|\r|\n"
_FINAL_NEWLINE = r"(?:\r\n|\r|\n)\z"
_WHITESPACE = "[ \t\n\u000b\f\r]"


def lines(text="text") -> Column:
    """Array of the text's lines; empty for a null or empty text."""
    t = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(t, _FINAL_NEWLINE, "")
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(body, _NEWLINE, -1))


def _space_tokens(line: Column) -> Column:
    stripped = F.rtrim(line)                   # rtrim removes U+0020 only
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def _whitespace_tokens(line: Column) -> Column:
    stripped = F.regexp_replace(line, _WHITESPACE + r"+\z", "")
    return (F.when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _WHITESPACE, -1)))


def tokens(text="text", mode: str = "space") -> Column:
    """Array of the text's tokens under ``mode`` (``space`` or ``whitespace``)."""
    if mode == "space":
        per_line = _space_tokens
    elif mode == "whitespace":
        per_line = _whitespace_tokens
    else:
        raise ValueError(f"unknown tokenizer mode {mode!r}")
    return F.flatten(F.transform(lines(text), per_line))
