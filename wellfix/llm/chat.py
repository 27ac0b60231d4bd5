"""Chat templating for multimodal conversations, using only DataFrame operations.

A turn is rendered as `<|im_start|>role`, a newline, its newline-separated content parts, `<|im_end|>`
and a newline. Image, audio and document parts become placeholders such as `<|image|>`.
Every control token starts with `<|`, so text is escaped by inserting a backslash between those two
characters. If they are already separated only by backslashes, one more is added.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellfix.operators.timeline import RunningAggregate, Timeline

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_BREAK = "<|newline|>"
ATTACHMENT_TYPES = ("image", "audio", "document")
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields are null."""
    values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(type_).alias(name)
            for name, type_ in PART_FIELDS.items()
        )
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape any control tokens in the text. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\\*+\|)", r"<\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


class PartVisitor(ABC):
    """Builds an expression that dispatches on a content part's type. Unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_image(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_audio(self, part: Column) -> Column: ...

    @abstractmethod
    def visit_document(self, part: Column) -> Column: ...


class PlaceholderVisitor(PartVisitor):
    """Renders a content part as escaped text or a placeholder token."""

    def visit_text(self, part: Column) -> Column:
        return escape_control_tokens(part["text"])

    def visit_image(self, part: Column) -> Column:
        return F.lit("<|image|>")

    def visit_audio(self, part: Column) -> Column:
        return F.lit("<|audio|>")

    def visit_document(self, part: Column) -> Column:
        return F.lit("<|document|>")


@dataclass(frozen=True)
class TokenCountVisitor(PartVisitor):
    """Estimates a content part's token count after the model expands placeholders.

    An attachment with a missing or invalid size counts as one patch, second or page. Text is
    estimated at one token per word or other non-whitespace character.
    """

    patch_pixels: int = 28
    per_second: int = 25
    per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return F.regexp_count(
            escape_control_tokens(part["text"]), F.lit(r"[\p{L}\p{M}\p{N}]++|\S")
        ).cast("long")

    def visit_image(self, part: Column) -> Column:
        return _billable_units(part["width"] / self.patch_pixels) * _billable_units(
            part["height"] / self.patch_pixels
        )

    def visit_audio(self, part: Column) -> Column:
        return _billable_units(part["seconds"]) * self.per_second

    def visit_document(self, part: Column) -> Column:
        return _billable_units(part["pages"]) * self.per_page


def _billable_units(amount: Column) -> Column:
    return F.when(amount.between(1, 2**31), F.ceil(amount)).otherwise(1)


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 1000,
    placeholder_visitor: PartVisitor = PlaceholderVisitor(),
    token_counter: PartVisitor = TokenCountVisitor(),
) -> DataFrame:
    """Build training examples from rows with `conv_id`, `turn`, `role` and an array of `parts`.

    Each conversation is split into examples of at most `max_turns` turns, numbered by `segment` from 0,
    so no task has to hold an unbounded conversation. Concatenating the segments gives the full text.

    Each example has the `formatted` text, `n_turns`, `n_tokens` after placeholder expansion, the
    `loss_spans` of the text parts of `trained_roles`, and the ordered `attachments`, each with its
    placeholder's span, type, URI and token count. Spans are zero-based, half-open UTF-8 byte ranges.

    Turns are ordered by `turn` with nulls last, then by role and content. Duplicate rows are kept.
    A null role, text or parts array is treated as empty. Rows with a null `conv_id` form one
    conversation. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("An example has at least one turn.")

    def make_fragment(
        text: Column, token_count: Column, content: Column | None = None
    ) -> Column:
        content = part("markup") if content is None else content
        is_attachment = F.coalesce(
            content["type"].isin(*ATTACHMENT_TYPES), F.lit(False)
        )
        attachment = F.when(
            is_attachment,
            F.struct(content["type"].alias("type"), content["uri"].alias("uri")),
        )
        return F.struct(
            text.alias("text"),
            token_count.cast("long").alias("tokens"),
            attachment.alias("attachment"),
        )

    def render_part(content: Column, index: Column) -> Column:
        separator = make_fragment(F.when(index > 0, "\n").otherwise(""), F.lit(0))
        return F.array(
            separator,
            make_fragment(
                placeholder_visitor.visit(content),
                token_counter.visit(content),
                content,
            ),
        )

    role = F.replace(
        escape_control_tokens(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK)
    )
    header = make_fragment(
        F.concat(F.lit(TURN_START), role, F.lit("\n")),
        1 + token_counter.visit(part("text", text=F.col("role"))),
    )
    body = F.coalesce(F.flatten(F.transform("parts", render_part)), F.array())
    fragments = F.concat(
        F.array(header), body, F.array(make_fragment(F.lit(TURN_END), F.lit(1)))
    )

    input_df = turns_df.selectExpr(
        "conv_id", "turn IS NULL AS is_last", "turn", "role", "parts"
    )
    timeline = Timeline(input_df, ["conv_id"], ["is_last", "turn", "role", "parts"])
    numbered_df = timeline.scan(
        input_df, number=RunningAggregate("sum", "1", "through")
    )
    segment = F.expr(f"(number - 1) div {max_turns:d} AS segment")
    exploded_df = numbered_df.select(
        "conv_id", segment, "role", "number", F.posexplode(fragments)
    ).select("*", "col.*")
    end_offset = F.sum(F.octet_length("text")).over(
        Window.partitionBy("conv_id", "segment").orderBy("number", "pos")
    )
    spans_df = exploded_df.withColumn("end", end_offset).withColumn(
        "start", F.col("end") - F.octet_length("text")
    )

    # After the header, separators and parts alternate, so parts are at even positions.
    is_trained = F.expr("pos > 0 AND pos % 2 = 0 AND attachment IS NULL") & F.col(
        "role"
    ).isin(*trained_roles)
    attachment_ref = F.struct(
        "start", "end", "attachment.type", "attachment.uri", "tokens"
    )
    return spans_df.groupBy("conv_id", "segment").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "text")))["text"], ""
        ).alias("formatted"),
        F.expr("count_if(pos = 0) AS n_turns"),
        F.sum("tokens").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.when(is_trained, F.struct("start", "end")))
        ).alias("loss_spans"),
        F.sort_array(
            F.collect_list(F.when(F.col("attachment").isNotNull(), attachment_ref))
        ).alias("attachments"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the `role` and `text` of each turn. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.split(F.replace(turn, F.lit(TURN_END)), "\n", 2)[index]
            for index in (0, 1)
        )
        role = F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, rf"\Q{TURN_START}\E"), lambda turn: turn != ""),
        parse_turn,
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span."""

    def slice_spans(text_bytes: Column) -> Column:
        return F.transform(
            spans,
            lambda span: text_bytes.substr(*_to_substring_args(span)).cast("string"),
        )

    # Wrapping the text in a single-element transform casts it to binary once, not once per span.
    return F.transform(
        F.transform(F.array(formatted.cast("binary")), slice_spans)[0], unescaped
    )


def _to_substring_args(span: Column) -> tuple[Column, Column]:
    return (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")
