"""Typed parts of a chat turn, a visitor that flattens them to text, and a parser for that text.

A turn is ``<|im_start|>role``, a line feed, the content, ``<|im_end|>`` and a line feed. In roles
and text, ``<|`` is escaped with a backslash between its characters (one more, if it already has
some), so input cannot inject a special token or placeholder and escaping is always reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any, NamedTuple

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_LINE_FEED_IN_ROLE = "<|newline|>"
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_TO_ESCAPE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")


def escape(text: str) -> str:
    """Escape the text so that it contains no literal ``<|``."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Restore the exact text that was passed to :func:`escape`."""
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each formatted turn, with attachments left as placeholders."""
    for role, content in _TURN_PATTERN.findall(formatted):
        yield unescape(role.replace(_LINE_FEED_IN_ROLE, "\n")), unescape(content)


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for the roles that contribute to the loss and for attachment token counts."""

    trained_roles: tuple[str, ...] = ("assistant",)
    pixels_per_patch: int = 28
    max_image_tokens: int = 1280
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768


class Text(NamedTuple):
    text: str | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    uri: str | None
    seconds: float | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    uri: str | None
    pages: int | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


def parse_parts(records: Iterable[Mapping[str, Any] | None]) -> Iterator[Part]:
    """Parse records into typed parts. An unknown type is a document if it has a URI, else text.

    Adjacent text parts are concatenated, so a special token split across them is still escaped.
    """

    def get_part_type(record: Mapping[str, Any]) -> type[Part]:
        return _PART_TYPES.get(
            record.get("type"), Document if record.get("uri") else Text
        )

    for part_type, group in groupby(filter(None, records), get_part_type):
        if part_type is Text:
            yield Text("".join(record.get("text") or "" for record in group))
        else:
            yield from (
                part_type(*map(record.get, part_type._fields)) for record in group
            )


@dataclass
class Flattener:
    """Visitor that renders the parts of successive turns as text. Offsets are in code points."""

    template: ChatTemplate
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    n_turns: int = 0
    loss_spans: list[dict[str, int]] = field(default_factory=list)
    attachments: list[dict[str, Any]] = field(default_factory=list)
    _trained: bool = False

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        self._trained = role in self.template.trained_roles
        self._write(TURN_START + escape(role).replace("\n", _LINE_FEED_IN_ROLE) + "\n")
        for part in parts:
            part.accept(self)
        self._write(TURN_END + "\n")
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        start = self.length
        self._write(escape(part.text))
        if self._trained and part.text:
            self.loss_spans.append({"start": start, "end": self.length})

    def visit_image(self, part: Image) -> None:
        """Attach an image at one token per patch, up to the maximum. Use the maximum if size is unknown."""
        max_tokens = self.template.max_image_tokens
        patch_size = self.template.pixels_per_patch
        n_cols, n_rows = (
            math.ceil(_positive_or_zero(side) / patch_size)
            for side in (part.width, part.height)
        )
        self._attach("image", part.uri, min(n_cols * n_rows or max_tokens, max_tokens))

    def visit_audio(self, part: Audio) -> None:
        n_tokens = math.ceil(
            _positive_or_zero(part.seconds) * self.template.tokens_per_second
        )
        self._attach("audio", part.uri, max(n_tokens, 1))

    def visit_document(self, part: Document) -> None:
        n_pages = _positive_or_zero(part.pages) or 1
        self._attach("document", part.uri, n_pages * self.template.tokens_per_page)

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        self.attachments.append(
            {"type": part_type, "uri": uri, "at": self.length, "n_tokens": n_tokens}
        )
        self._write(f"<|{part_type}_{len(self.attachments)}|>")

    def _write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _positive_or_zero(value: float | None) -> float:
    """Return the value if it is positive and finite, otherwise zero."""
    return value if value and 0 < value < math.inf else 0
