"""Chat template rendering for training data, with round-trip validation.

A message containing the template's control strings could inject or corrupt a turn. To prevent
this, the rendered text is parsed and compared with the source turns. The first mismatched turn is
escaped, and the process repeats until every turn matches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.llm.frames import limit_arrow_batch_size, text_or_empty

TURNS_PER_PART = 256
ROWS_PER_BATCH = 64


class Turn(NamedTuple):
    role: str
    text: str


class RenderedTurns(NamedTuple):
    """Rendered turns. ``loss_spans`` are the half-open character ranges of assistant messages."""

    formatted: str
    loss_spans: list[tuple[int, int]]
    n_escaped: int


class TemplateParseError(ValueError):
    """Raised when text is not a valid sequence of turns for the template."""


class ChatTemplate:
    """Renderer and parser for a chat format.

    ``frames`` maps each known role to its opening and closing delimiters. ``named`` holds the
    prefix, separator and suffix used for any other role, whose name is written explicitly.
    ``controls`` lists the control strings, which may appear unescaped only in delimiters. In
    message text, a control string is escaped by inserting a backslash after its first character,
    in addition to any backslashes already there.
    """

    def __init__(
        self,
        frames: Mapping[str, tuple[str, str]],
        named: tuple[str, str, str],
        controls: Sequence[str],
    ):
        self.frames, self.named = dict(frames), named
        self._roles = {prefix: role for role, (prefix, _) in frames.items()}
        prefixes = sorted([*self._roles, named[0]], key=len, reverse=True)
        self._opener = re.compile("|".join(map(re.escape, prefixes)))
        self._control = re.compile("|".join(map(re.escape, controls)))
        control_parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        self._to_escape = re.compile(
            "|".join(rf"{head}(?=\\*{rest})" for head, rest in control_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{rest})" for head, rest in control_parts)
        )

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse rendered text into turns, left to right without backtracking."""

        def read_until(delimiter: str) -> str:
            nonlocal pos
            start, end = pos, formatted.find(delimiter, pos)
            if end < 0 or self._control.search(formatted, start, end):
                raise TemplateParseError(f"expected text and {delimiter!r} at {start}")
            pos = end + len(delimiter)
            return self.unescape(formatted[start:end])

        pos = 0
        while pos < len(formatted):
            if not (prefix_match := self._opener.match(formatted, pos)):
                raise TemplateParseError(f"expected a turn at {pos}")
            pos = prefix_match.end()
            if (role := self._roles.get(prefix_match[0])) is None:
                yield Turn(read_until(self.named[1]), read_until(self.named[2]))
            else:
                yield Turn(role, read_until(self.frames[role][1]))

    def render(self, turns: Sequence[Turn]) -> RenderedTurns:
        """Render turns so they parse back exactly, escaping only those that fail to round-trip."""
        escaped_indices: set[int] = set()
        while True:
            rendered, parsed_turns = self._write(turns, escaped_indices), []
            with suppress(TemplateParseError):
                parsed_turns.extend(self.parse(rendered.formatted))
                if parsed_turns == list(turns):
                    return rendered
            mismatches = (
                i
                for i, (actual, expected) in enumerate(zip(parsed_turns, turns))
                if actual != expected
            )
            if (
                mismatch_index := next(mismatches, len(parsed_turns))
            ) in escaped_indices:
                raise TemplateParseError(
                    f"the template cannot express turn {mismatch_index}, even escaped"
                )
            escaped_indices.add(mismatch_index)

    def _write(self, turns: Sequence[Turn], escaped_indices: set[int]) -> RenderedTurns:
        parts, spans, offset = [], [], 0
        for index, turn in enumerate(turns):
            role, text = map(self.escape, turn) if index in escaped_indices else turn
            fallback_delimiters = self.named[0] + role + self.named[1], self.named[2]
            prefix, suffix = self.frames.get(turn.role, fallback_delimiters)
            if turn.role == "assistant":
                spans.append((offset + len(prefix), offset + len(prefix) + len(text)))
            parts.append(prefix + text + suffix)
            offset += len(parts[-1])
        return RenderedTurns("".join(parts), spans, len(escaped_indices))


# The instruction-tag format that many open models use.
INSTRUCTION_TEMPLATE = ChatTemplate(
    frames={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("<s>[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    named=("[ROLE] ", " [TEXT] ", " [/ROLE]"),
    controls="<s> </s> <<SYS>> <</SYS>> [INST] [/INST] [ROLE] [TEXT] [/ROLE]".split(),
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Render ``turns_df`` (conv_id, turn, role, text) with loss spans for assistant messages.

    Returns conv_id, part, formatted, loss_spans and n_escaped. A conversation with turns 0 to 255
    produces one row. Longer conversations are split by turn number into parts that can be rendered
    in parallel; concatenating them in ``part`` order gives the full text.

    Null text and roles are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept as repeated turns. Rows with a null conv_id form
    a single conversation. Other columns are ignored, and empty input returns an empty result.
    """

    def render_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, turn_bucket), bucket_rows in groupby(rows, itemgetter(0, 1)):
            turns = (Turn(role, text) for *_, role, text in bucket_rows)
            part_index = 0
            while part := list(islice(turns, TURNS_PER_PART)):
                yield conv_id, (turn_bucket, part_index), *template.render(part)
                part_index += 1

    turn_bucket = coalesce(
        floor(col("turn") / TURNS_PER_PART).cast("long"), lit(2**63 - 1)
    )
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    sorted_df = (
        turns_df.select("conv_id", turn_bucket.alias("stretch"), "turn", role, text)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    )
    return _map_rows(
        sorted_df,
        render_parts,
        "part struct<stretch: long, number: long>, formatted string, "
        "loss_spans array<struct<start: long, end: long>>, n_escaped long",
    )


def audit_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Audit the output of :func:`format_conversations` using only its text and loss spans.

    Returns one row per conversation with n_turns and turns_sha256 (over role, newline, text,
    newline for each parsed turn), loss_chars and loss_sha256 (over the unescaped text in the loss
    spans), and formatted_chars. Hashing is sequential, so each conversation's parts are streamed
    in order through a single task.
    """

    def compute_checksums(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                turns = list(template.parse(text))
                loss_text = "".join(
                    template.unescape(text[s["start"] : s["end"]]) for s in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_rows(
        sorted_df.select("conv_id", "formatted", "loss_spans"),
        compute_checksums,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``, which yields conv_id plus ``columns``."""
    schema = StructType.fromDDL(f"conv_id {df.dtypes[0][1]}, {columns}")
    struct_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, struct_type))

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
