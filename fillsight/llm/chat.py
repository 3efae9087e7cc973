"""Chat formatting with any template, and the span of each turn found from its output alone.

The template is a function from a list of turns to text, and nothing is known about it.  It
renders the conversation up to each turn; what the output gained over the previous one is
that turn's span.  If an output does not begin with the previous one, the template rewrites
history (some drop earlier reasoning, or move the system turn), and spans would be wrong:
such conversations are reported and get none.  Where role and text lie within a span is found by
rendering the turn with a marker in place of each.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

#: Control strings of common chat formats: <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"
_BARE = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_MARKER = "\x00"

OFFSETS = ("start", "end", "text_start", "text_end", "role_start", "role_end")
FORMATTED = ("formatted string, rewrites_history boolean, "
             f"turns array<struct<role: string, {', '.join(f'{name}: bigint' for name in OFFSETS)}>>")


def escape(text: str) -> str:
    """The text with a backslash inside each control string, so that none is left."""
    return _BARE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def escape_role(role: str) -> str:
    """An escaped role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """Undoes ``escape_role``."""
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


def marked_turns(turns: Sequence[Turn]) -> str:
    """The default template: a start mark, the role on its own line, the text and an end mark."""
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def render(turns: Sequence[Turn], template: Template) -> tuple[str, bool, list[tuple[str | int | None, ...]]]:
    """The formatted conversation, whether history was rewritten, and each turn's role and OFFSETS.

    Roles and texts are escaped before the template sees them, also line breaks in a role.
    Offsets count code points: start and end of the turn, of its text and of its role.  The last
    two are null if the template does not write the role as it is.
    """
    safe = [(escape_role(role), escape(text)) for role, text in turns]
    before, spans = template([]), []
    for n, (role, text) in enumerate(safe, 1):
        output = template(safe[:n])
        marked = template([*safe[:n - 1], (role, _MARKER)])
        at = marked.rfind(_MARKER)
        end = len(output) - (len(marked) - at - 1)
        if not output.startswith(before) or at < len(before) or output[at:end] != text:
            return template(safe), True, []
        marked = template([*safe[:n - 1], (_MARKER, text)])
        role_at = marked.find(_MARKER, len(before))
        written = role_at >= 0 and output[len(before):] == marked[len(before):role_at] + role + marked[role_at + 1:]
        spans.append((turns[n - 1][0], len(before), len(output), at, end, *((role_at, role_at + len(role)) if written else (None, None))))
        before = output
    return before, False, spans


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``rewrites_history`` and ``turns`` with their spans.

    Turns are ordered by ``turn``, then role and text where that repeats or is null; repeated
    rows are turns of their own.  A null role or text is empty.  Rows without a conversation
    id form one conversation.
    """
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), *((name, pa.int64()) for name in OFFSETS)]))
        names = [field.name for field in kind.value_type]
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [render([(turn["role"], turn["text"]) for turn in turns], template)
                        for turns in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([row[0] for row in rows], pa.string()),
                     pa.array([row[1] for row in rows]),
                     pa.array([[dict(zip(names, span)) for span in row[2]] for row in rows], kind)],
                    ["conv_id", "formatted", "rewrites_history", "turns"])

    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .mapInArrow(formatted, f"conv_id bigint, {FORMATTED}"))


def read_back(formatted: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Digests of what the formatted text holds, for checking it against its source.

    ``turns_sha256`` covers role, line break, text and line break of each turn, both as they
    stand in the output; a role that the template does not write is empty.  ``loss_sha256`` covers
    the texts of ``trained_role``, which are what a model would learn; ``loss_chars`` and
    ``formatted_chars`` count code points.
    """
    import hashlib

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, turns in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted", "turns"))):
                texts = [unescape(text[turn["text_start"]:turn["text_end"]]) for turn in turns]
                roles = ["" if turn["role_start"] is None else unescape_role(text[turn["role_start"]:turn["role_end"]]) for turn in turns]
                whole = "".join(f"{role}\n{own}\n" for role, own in zip(roles, texts))
                loss = "".join(own for turn, own in zip(turns, texts) if turn["role"] == trained_role)
                rows.append((conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                             hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) if k else pa.array(column, pa.int64()) for k, column in enumerate(zip(*rows))],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "turns").mapInArrow(
        digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
