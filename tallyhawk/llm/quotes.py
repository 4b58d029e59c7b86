"""Split messages into original and quoted text, and hash the passages of both."""

import re
from itertools import groupby
from typing import NamedTuple

import xxhash

_QUOTE_MARKS = re.compile(r"(?:[ \t]{0,3}>)+ ?")
# Attribution lines that email clients insert before a quote, in English, French, German and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|a écrit|schrieb\b.{0,80}|escribió) ?:\s*$"
)
_ORIGINAL_MESSAGE = re.compile(r"\s*-{2,} ?original message ?-{2,}\s*", re.IGNORECASE)
_SENTENCE_END = re.compile(r"[.!?](?:\s|$)|\n\n")
_WORD = re.compile(r"\w+")


class Passage(NamedTuple):
    """A hashed line or sentence. ``depth`` is 0 for unquoted text, and ``size`` is the normalised length."""

    depth: int
    passage_hash: int
    size: int


def split_quotes(text: str) -> list[tuple[int, str]]:
    """Split a message into ``(quote depth, text)`` blocks, dropping attribution and separator lines.

    Each leading ``>`` adds a level, and an "Original Message" separator adds one to every line after it.
    Quote markers inside fenced code blocks are treated as literal text.
    """
    lines: list[tuple[int, str]] = []
    base_depth, in_code = 0, False
    for line in text.replace("\r\n", "\n").split("\n"):
        in_code ^= line.startswith("```")
        prefix = None if in_code else _QUOTE_MARKS.match(line)
        depth, content = (
            (base_depth + prefix[0].count(">"), line[prefix.end() :])
            if prefix
            else (base_depth, line)
        )
        if not prefix and not in_code and _ORIGINAL_MESSAGE.fullmatch(content):
            base_depth += 1
            continue
        while lines and lines[-1][0] < depth and not lines[-1][1].strip():
            lines.pop()
        if lines and lines[-1][0] < depth and _ATTRIBUTION.search(lines[-1][1]):
            lines.pop()
        lines.append((depth, content))
    blocks = groupby(lines, key=lambda line: line[0])
    return [
        (depth, "\n".join(content for _, content in block).strip("\n"))
        for depth, block in blocks
    ]


def parse_message(text: str) -> tuple[str, list[Passage]]:
    """Return the message with quotes removed, and its hashed passages at every quote depth.

    A passage is a line or a sentence, normalised to lowercase words. Lines match excerpts quoted
    verbatim, while sentences match excerpts that were re-wrapped.
    """
    blocks = split_quotes(text)
    passages = set()
    for depth, block in blocks:
        for fragment in {*block.split("\n"), *_SENTENCE_END.split(block)}:
            if normalised := " ".join(_WORD.findall(fragment.casefold())):
                passages.add(
                    Passage(
                        depth,
                        xxhash.xxh3_64_intdigest(normalised.encode()) - 2**63,
                        len(normalised),
                    )
                )
    return "\n".join(
        block for depth, block in blocks if depth == 0 and block.strip()
    ), sorted(passages)
