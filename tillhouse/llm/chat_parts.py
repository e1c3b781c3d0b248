"""Typed chat message content parts and the chat template that renders them as a string."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.logic import any_of

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, "
    "width: int, height: int, seconds: double, pages: int>"
)
ATTACHMENT_TYPES = ("image", "audio", "document")
_ATTACHMENTS_SCHEMA = (
    "array<struct<type: string, uri: string, start: bigint, n_tokens: bigint>>"
)


def text_part(text: Column) -> Column:
    return F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA)


class PartVisitor(ABC):
    """Builds a column expression that dispatches on the content part's type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on `part.type`, treating unknown and null types as text."""
        return (
            F.when(part.type == "image", self.image(part))
            .when(part.type == "audio", self.audio(part))
            .when(part.type == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartExpander(PartVisitor):
    """Expands a part into its `text`, or into an attachment's `type`, `uri` and `n_tokens`.

    An attachment counts as at least one tile, second or page, even if its size is unknown.
    """

    tile_pixels: int = 512
    tile_tokens: int = 256
    second_tokens: int = 25
    page_tokens: int = 512

    def text(self, part: Column) -> Column:
        return self._piece(part, F.coalesce(part.text, F.lit("")), F.lit(0))

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_at_least_one(pixels / self.tile_pixels)
            for pixels in (part.width, part.height)
        )
        return self._piece(part, F.lit(None), tiles_x * tiles_y * self.tile_tokens)

    def audio(self, part: Column) -> Column:
        return self._piece(
            part, F.lit(None), _ceil_at_least_one(part.seconds) * self.second_tokens
        )

    def document(self, part: Column) -> Column:
        return self._piece(
            part, F.lit(None), _ceil_at_least_one(part.pages) * self.page_tokens
        )

    def _piece(self, part: Column, text: Column, n_tokens: Column) -> Column:
        expanded_part = F.struct(text, part.type, part.uri, n_tokens)
        return expanded_part.cast(
            "struct<text: string, type: string, uri: string, n_tokens: bigint>"
        )


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value).try_cast("int"), F.lit(1)).cast("long")


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a chat turn as `opening` + role + `says` + content + `closing`.

    Control tokens in the text are escaped by inserting a backslash after their first character,
    in addition to any already there. For example, `</s>` becomes `<\\/s>`. Escaping prevents
    content from injecting a turn, is reversible, and leaves all other text unchanged.
    """

    opening: str = "<s>"
    says: str = "<|says|>"
    closing: str = "</s>"
    placeholder: str = "<|%s|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self) -> None:
        reserved_chars = {token[:1] for token in self.controls} | {"\\"}
        if any(
            len(token) < 2 or reserved_chars & set(token[1:]) for token in self.controls
        ):
            raise ValueError(
                "a control string must not hold a backslash or the start of one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        placeholders = (self.placeholder % part_type for part_type in ATTACHMENT_TYPES)
        return (self.opening, self.says, self.closing, *placeholders, *self.reserved)

    def _initials(self) -> str:
        """Return a regex matching the first character of any control token, escaped or not."""
        pairs = ((re.escape(token[0]), re.escape(token[1:])) for token in self.controls)
        return "(" + "|".join(rf"{first}(?=\\*+{rest})" for first, rest in pairs) + ")"

    def escape(self, text: Column) -> Column:
        may_need_escape = any_of(
            map(text.contains, sorted({token[0] for token in self.controls}))
        )
        return F.when(
            may_need_escape, F.regexp_replace(text, self._initials(), r"$1\\")
        ).otherwise(text)

    def unescape(self, text: Column) -> Column:
        unescaped = F.regexp_replace(text, self._initials() + r"\\", "$1")
        return F.when(text.contains("\\"), unescaped).otherwise(text)

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.says))

    def flatten(self, expanded_parts: Column) -> Column:
        """Render expanded parts as a `body` string and `attachments` with offsets into it.

        Adjacent text parts are concatenated before escaping to catch control tokens that span parts.
        """

        def make_state(body: Column, attachments: Column, pending: Column) -> Column:
            schema = f"struct<body: string, attachments: {_ATTACHMENTS_SCHEMA}, pending: string>"
            return F.struct(body, attachments, pending).cast(schema)

        def render_body(acc: Column) -> Column:
            return F.concat(acc.body, self.escape(acc.pending))

        def append_part(acc: Column, part: Column) -> Column:
            attachment = F.struct(
                part.type, part.uri, F.length(render_body(acc)), part.n_tokens
            )
            with_attachment = make_state(
                F.concat(
                    render_body(acc), F.format_string(self.placeholder, part.type)
                ),
                F.concat(
                    acc.attachments, F.array(attachment).cast(_ATTACHMENTS_SCHEMA)
                ),
                F.lit(""),
            )
            with_text = acc.withField("pending", F.concat(acc.pending, part.text))
            return F.when(part.text.isNull(), with_attachment).otherwise(with_text)

        initial = make_state(F.lit(""), F.array(), F.lit(""))
        return F.aggregate(
            expanded_parts,
            initial,
            append_part,
            lambda acc: acc.withField("body", render_body(acc)),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with unescaped `role` and `text` fields."""

        def parse_turn(turn: Column) -> Column:
            header, body = (
                F.substring_index(turn, self.says, count) for count in (1, -1)
            )
            role = F.substring_index(header, self.opening, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), parse_turn
        )
