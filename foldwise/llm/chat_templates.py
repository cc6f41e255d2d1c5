"""Chat templates: the markers that delimit turns, and reversible escaping of those markers in message text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    flatten,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers used to format a conversation.

    A conversation is ``begin`` followed by blocks. A block is a run of consecutive turns with the same role, joined
    by ``next_turn``. ``roles`` maps a role to its opening and closing markers. For any other role, the block opens
    with the role name between the first two markers of ``named`` and closes with the third.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]
    next_turn: str

    def __post_init__(self) -> None:
        """Validate the markers. Overlapping markers could form by accident where text adjoins a marker."""
        markers = self.controls
        if len(set(markers)) < len(markers) or any(
            len(marker) < 2 or "\\" in marker for marker in markers
        ):
            raise ValueError(
                "Markers have to differ, and have two or more characters but no backslash."
            )
        for first, second in product(markers, repeat=2):
            suffixes = tuple(first[i:] for i in range(1, len(first)))
            if second.startswith(suffixes) or (first != second and first in second):
                raise ValueError(f"The markers {first} and {second} overlap.")

    @property
    def controls(self) -> list[str]:
        role_markers = [marker for markers in self.roles.values() for marker in markers]
        return [*filter(None, [self.begin]), *role_markers, *self.named, self.next_turn]

    def escape(self, text: Column) -> Column:
        r"""Insert a backslash after the first character of every marker: ``[INST]`` becomes ``[\INST]``.

        A marker that already contains backslashes gets one more, so escaping is reversible. Other text is unchanged.
        """
        return regexp_replace(text, self._first_characters(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._first_characters(r'\\')})\\", "$1")

    def opening(self, role: Column) -> Column:
        return self._marker(
            role, 0, concat(lit(self.named[0]), self.escape(role), lit(self.named[1]))
        )

    def closing(self, role: Column) -> Column:
        return self._marker(role, 1, lit(self.named[2]))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each with its ``role`` and unescaped ``text``."""
        openings = {role: opening for role, (opening, _) in self.roles.items()}
        body = substring(formatted, len(self.begin) + 1, octet_length(formatted))
        blocks = array_remove(
            split(
                body,
                f"(?={_build_marker_pattern([*openings.values(), self.named[0]])})",
            ),
            "",
        )

        def split_block(block: Column) -> Column:
            role_cases = (
                when(block.startswith(opening), role)
                for role, opening in openings.items()
            )
            role = coalesce(*role_cases, lit(None).cast("string"))
            return struct(
                role.alias("role"),
                split(block, _build_marker_pattern(self.controls)).alias("between"),
            )

        def extract_turns(block: Column) -> Column:
            segments = block["between"]
            start = when(isnull(block["role"]), 3).otherwise(2)
            role = coalesce(block["role"], self.unescape(segments[1])).alias("role")
            texts = F.slice(segments, start, size(segments) - start)
            return transform(
                texts, lambda text: struct(role, self.unescape(text).alias("text"))
            )

        return flatten(transform(transform(blocks, split_block), extract_turns))

    def _marker(self, role: Column, index: int, default: Column) -> Column:
        return coalesce(
            *(
                when(role == name, markers[index])
                for name, markers in self.roles.items()
            ),
            default,
        )

    def _first_characters(self, followed_by: str) -> str:
        """Build a regex that matches the first character of any marker, ignoring backslashes inside the marker."""
        alternatives = (
            f"{re.escape(marker[0])}(?={followed_by}"
            + "".join(rf"\\*+{re.escape(char)}" for char in marker[1:])
            + ")"
            for marker in self.controls
        )
        return f"{_first_char_lookahead(self.controls)}(?:{'|'.join(alternatives)})"


def _first_char_lookahead(markers: Iterable[str]) -> str:
    """Build a lookahead that lets the regex engine skip most positions with a single character-class check."""
    return f"(?=[{''.join(sorted({re.escape(marker[0]) for marker in markers}))}])"


def _build_marker_pattern(markers: list[str]) -> str:
    return f"{_first_char_lookahead(markers)}(?:{'|'.join(map(re.escape, markers))})"


# Two common template styles: a dedicated marker pair per role, and shared markers around the role name.
INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    named=("[ROLE]", "[/ROLE]", "[/TURN]"),
    next_turn="[NEXT]",
)
CHATML_TEMPLATE = ChatTemplate(
    "", {}, ("<|im_start|>", "<|im_sep|>", "<|im_end|>"), "<|im_next|>"
)
