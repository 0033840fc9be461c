"""Converting chat records of many layouts into one training format.

A record's layout is recognised by a fingerprint: a hash of the paths of its fields, leaving
out fields that no layout uses.  Each known fingerprint selects a declarative mapping that says
where roles and texts stand.
The turns are then written with markers that no text can imitate, and read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Names that sources give to the three roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record holds its turns.

    ``turns`` is the path of a list of turns (empty: the record is one turn), ``role`` and
    ``text`` are paths within a turn.  ``fixed`` lists paths with a role each instead; texts in
    a row with the same role make one turn.
    """

    paths: frozenset[str]
    turns: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, str], ...] = ()


def _layout(turns: str = "", role: str = "", text: str = "", fixed: tuple[tuple[str, str], ...] = ()) -> Layout:
    prefix = f"{turns}[]." if turns else ""
    paths = [path for path, _ in fixed] if fixed else [prefix + role, prefix + text]
    return Layout(frozenset(paths), turns, role, text, fixed)


LAYOUTS = [
    _layout(role="role", text="content"),
    _layout(role="role", text="text"),
    _layout(role="from", text="value"),
    _layout(role="author.role", text="content.text"),
    _layout(turns="messages", role="role", text="content"),
    _layout(turns="conversations", role="from", text="value"),
    _layout(fixed=(("prompt", "user"), ("completion", "assistant"))),
    _layout(fixed=(("prompt", "user"), ("response", "assistant"))),
    _layout(fixed=(("instruction", "user"), ("output", "assistant"))),
    _layout(fixed=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
    _layout(fixed=(("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    _layout(fixed=(("question", "user"), ("answer", "assistant"))),
]
_USED_PATHS = frozenset().union(*(layout.paths for layout in LAYOUTS))


def field_paths(value, prefix: str = "") -> set[str]:
    """Paths of all fields with a plain value; list items share the path ``name[]``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{prefix}[]") for v in value))
    return {prefix}


def fingerprint(paths: set[str] | frozenset[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


_BY_FINGERPRINT = {fingerprint(layout.paths): layout for layout in LAYOUTS}


def _layout_of(paths: set[str]) -> Layout | None:
    """The layout of a record with these fields.

    A record that mixes fields of several layouts has the one that explains most of them.
    """
    used = paths & _USED_PATHS
    found = _BY_FINGERPRINT.get(fingerprint(used))
    return found or max((x for x in LAYOUTS if x.paths <= used), key=lambda x: len(x.paths), default=None)


def _at(value, path: str):
    """What stands at ``path``, or None where a field is missing."""
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _plain(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value)


def _turns(record: str | None) -> tuple[str | None, list[tuple[str, str]]]:
    """The fingerprint of a record and its turns; no turns if the layout is unknown."""
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None, []
    paths = field_paths(value)
    mark, layout = fingerprint(paths), _layout_of(paths)
    if layout is None:
        return mark, []
    if layout.fixed:
        turns = []
        for role, parts in groupby(layout.fixed, key=lambda part: part[1]):
            texts = [_plain(_at(value, path)) for path, _ in parts]
            turns.append((role, "\n\n".join(filter(None, texts))))
        return mark, turns
    turns = _at(value, layout.turns) if layout.turns else [value]
    pairs = [(_plain(_at(turn, layout.role)), _plain(_at(turn, layout.text))) for turn in turns]
    return mark, [(ROLES.get(role, role), text) for role, text in pairs]


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """One row per turn: the columns of ``records`` but ``record``, with ``part``, ``role``, ``text``.

    ``record`` holds JSON in any known layout; ``part`` numbers the turns of a record from 0.
    A missing role or text is empty.  A record in an unknown layout, or that is not JSON,
    gives one row with NULL role and text and its ``layout`` fingerprint, for a mapping to be
    added.
    """
    names = [c for c in records.columns if c not in (record, "part", "role", "text", "layout")]
    schema = StructType([records.schema[c] for c in names])
    schema = schema.add("part", "integer").add("role", "string").add("text", "string").add("layout", "string")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, value in enumerate(batch.column(record).to_pylist()):
                mark, turns = _turns(value)
                rows += [(i, k, role, text, mark) for k, (role, text) in enumerate(turns or [(None, None)])]
            owner, *columns = zip(*rows) if rows else ([],) * 5
            kinds = (pa.int32(), pa.string(), pa.string(), pa.string())
            arrays = [batch.column(name).take(pa.array(owner, pa.int64())) for name in names]
            yield pa.RecordBatch.from_arrays([*arrays, *map(pa.array, columns, kinds)], names=schema.names)

    return records.select(*names, record).mapInArrow(convert, schema)


# A turn is written as <|turn|>role\ntext<|end|>\n.  Control strings of this and of other common
# templates get a backslash after their first character when a text holds them, and strings
# that already look escaped get one more; taking one away again restores the text.
_CONTROL = r"(?=\||/?s>|/?SYS>|/?INST\])"
_ESCAPE = r"([<\[])(\\*)" + _CONTROL
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*)<\|end\|>\n", re.DOTALL)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, ``loss_start`` and ``loss_length``.

    A conversation's training text is the ``formatted`` strings of its turns in order, so a
    conversation of any length is never held in one row.  The loss mask covers the escaped
    text of each assistant turn: ``loss_length`` characters from ``loss_start``; other turns
    have length 0.  A NULL role or text is written as an empty one.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    role = F.replace(F.replace(_escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    text = _escaped(F.coalesce(F.col("text"), F.lit("")))
    learned = F.coalesce(F.col("role") == "assistant", F.lit(False))
    return turns.withColumns(
        {
            "formatted": F.concat(F.lit("<|turn|>"), role, F.lit("\n"), text, F.lit("<|end|>\n")),
            "loss_start": F.length(role) + len("<|turn|>\n"),
            "loss_length": F.when(learned, F.length(text)).otherwise(0),
        }
    )


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    match = _TURN.fullmatch(formatted)
    if match is None:
        raise ValueError(f"not a formatted turn: {formatted[:80]!r}")
    role = match[1].replace("%0A", "\n").replace("%25", "%")
    return unescape(role), unescape(match[2])


def conversation_digests(formatted: DataFrame, conversation: str, order: list[str]) -> DataFrame:
    """Read formatted conversations back and digest them, one row per conversation.

    ``formatted`` has the columns of ``format_turns``.  The rows are sorted by conversation
    and ``order`` and streamed, so a conversation of any length takes constant memory.
    """
    counts = ("loss_chars", "formatted_chars")
    schema = StructType([formatted.schema[conversation]]).add("n_turns", "long").add("turns_sha256", "string")
    schema = schema.add("loss_chars", "long").add("loss_sha256", "string").add("formatted_chars", "long")

    arrow_schema = to_arrow_schema(schema)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def digest() -> tuple:
            return current, state["n"], state["turns"].hexdigest(), state[counts[0]], state["loss"].hexdigest(), state[counts[1]]

        for batch in batches:
            columns = (conversation, "formatted", "loss_start", "loss_length")
            for key, text, start, length in zip(*(batch.column(c).to_pylist() for c in columns)):
                if state is None or key != current:
                    if state is not None:
                        done.append(digest())
                    current = key
                    state = {"n": 0, "turns": hashlib.sha256(), "loss": hashlib.sha256(), **dict.fromkeys(counts, 0)}
                role, content = read_turn(text)
                learned = unescape(text[start : start + length])
                state["n"] += 1
                state["turns"].update(f"{role}\n{content}\n".encode())
                state["loss"].update(learned.encode())
                state["loss_chars"] += len(learned)
                state["formatted_chars"] += len(text)
            yield as_batch(done)
            done = []
        if state is not None:
            yield as_batch([digest()])

    return (
        formatted.select(conversation, *order, "formatted", "loss_start", "loss_length")
        .repartition(conversation)
        .sortWithinPartitions(conversation, *order, "formatted")
        .mapInArrow(read, schema)
    )
