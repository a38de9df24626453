"""Reconstruct conversations from event logs and render them as training text.

An event log has the columns ``conv_id``, ``turn`` (the message's position in the conversation),
``seq`` (the event sequence number), ``kind``, ``role`` and ``text``. The event kinds are:

``start``       starts a message with the given role and initial text
``delta``       appends streamed text
``edit``        replaces the full text; late-arriving deltas are ignored
``regenerate``  discards the current text and starts a new attempt, which may be streamed
``delete``      removes the message, unless it is later edited or regenerated

The log is shuffled once, by conversation and turn range, so very long conversations are spread
across tasks to avoid skew. A task buffers one message and one output chunk at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from asknown.llm.batches import Columns, iterate_rows, map_partitions

TURN_START, TURN_END = "<turn>", "</turn>"

PART_TURNS = 256
CHUNK_CHARS = 1 << 20

_CHUNK_SCHEMA = (
    "conv_id long, part long, piece long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_LAST_PART = (1 << 63) - 1


class Event(NamedTuple):
    conv_id: int | None
    part: int
    turn: int | None
    seq: int | None
    kind: str | None
    role: str
    text: str


class Message(NamedTuple):
    role: str
    text: str


class ChatTemplate:
    """Renders a message as ``<turn>role``, a newline, its text, ``</turn>`` and a newline.

    To prevent turn injection, each backslash and the first character of each turn delimiter or
    ``reserved`` string is escaped as a backslash, its hexadecimal code point and a semicolon.
    """

    _TURN = re.compile(f"{TURN_START}([^\n]*)\n(.*?){TURN_END}\n", re.DOTALL)
    _ESCAPE = re.compile(r"\\([0-9a-f]+);")

    def __init__(
        self,
        reserved: Sequence[str] = ("<|",),
        loss_roles: Sequence[str] = ("assistant",),
    ):
        if not all(re.fullmatch(r"[^0-9a-f;\\][^\\]*", marker) for marker in reserved):
            raise ValueError(
                "a reserved string must not be one that an escape could help to form"
            )
        control_pattern = "|".join(
            map(re.escape, ("\\", TURN_START, TURN_END, *reserved))
        )
        self._control = re.compile(f"(?={control_pattern}).", re.DOTALL)
        self._loss_roles = frozenset(loss_roles)

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and its loss mask spans, as code point offsets."""
        turns, loss_spans, offset = [], [], 0
        for role, text in messages:
            header = TURN_START + self.escape(role).replace("\n", r"\a;") + "\n"
            body = self.escape(text)
            if role in self._loss_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            turns.append(f"{header}{body}{TURN_END}\n")
            offset += len(turns[-1])
        return "".join(turns), loss_spans

    def parse(self, text: str) -> list[Message]:
        """Parse rendered ``text`` back into messages."""
        return [Message(*map(self.unescape, turn)) for turn in self._TURN.findall(text)]

    def escape(self, text: str) -> str:
        return self._control.sub(lambda match: f"\\{ord(match[0]):x};", text)

    def unescape(self, text: str) -> str:
        return self._ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def format_conversations(
    events_df: DataFrame,
    template: ChatTemplate | None = None,
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Render an event log as training text.

    Returns ``conv_id``, ``part``, ``piece``, ``n_turns``, ``text`` and ``loss_spans``. Each
    conversation produces one row unless it crosses a multiple of ``PART_TURNS`` turns or exceeds
    ``piece_chars`` characters. It is then split at message boundaries; concatenate its rows in
    ``part``, ``piece`` order to reassemble it. Conversations with no messages left are dropped.

    A null role or text is treated as empty. Null turns and sequence numbers sort last, and rows
    with a null ``conv_id`` form one conversation. Tied events sort with starts first, then by kind,
    role and text. See ``replay_events`` for how duplicate and orphaned events are handled.
    """
    template = template or ChatTemplate()
    normalized_df = events_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"nvl(bigint(turn) div {PART_TURNS}, {_LAST_PART}) AS part",
        "bigint(turn) AS turn",
        "bigint(seq) AS seq",
        "string(kind) AS kind",
        "nvl(string(role), '') AS role",
        "nvl(string(text), '') AS text",
    )
    sort_keys = (asc_nulls_last("turn"), asc_nulls_last("seq"), expr("kind != 'start'"))
    sorted_df = normalized_df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_keys, "kind", "role", "text"
    )

    def render_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, n_chars = [], 0
        for key, events in groupby(
            map(Event._make, iterate_rows(slices)), lambda event: event[:2]
        ):
            for chunk_index, messages in enumerate(
                _chunk_messages(replay_events(events), piece_chars)
            ):
                text, loss_spans = template.render(messages)
                rows.append((*key, chunk_index, len(messages), text, loss_spans))
                n_chars += len(text)
                if n_chars >= CHUNK_CHARS:
                    yield list(zip(*rows))
                    rows, n_chars = [], 0
        if rows:
            yield list(zip(*rows))

    return map_partitions(sorted_df, render_partition, _CHUNK_SCHEMA)


def replay_events(events: Iterable[Event]) -> Iterator[Message]:
    """Replay one conversation's events, sorted by turn and sequence, and yield its final messages.

    Identical events with the same sequence number are deduplicated as redeliveries; events with a
    null sequence number are not. Each additional start in a turn begins a new message. Other kinds
    apply to the turn's latest message, creating it if its start event is missing. Unknown kinds
    are ignored.
    """
    for _, turn_events in groupby(events, attrgetter("turn")):
        prev_event = role = chunks = None
        is_streaming = True
        for event in turn_events:
            if event == prev_event and event.seq is not None:
                continue
            prev_event = event
            if event.kind == "start" and chunks is not None:
                yield Message(role, "".join(chunks))
            role = event.role if event.kind == "start" or not role else role
            if event.kind in ("start", "regenerate", "edit"):
                chunks = [event.text]
                is_streaming = event.kind != "edit"
            elif event.kind == "delete":
                chunks, is_streaming = None, False
            elif event.kind == "delta" and is_streaming:
                chunks = chunks or []
                chunks.append(event.text)
        if chunks is not None:
            yield Message(role, "".join(chunks))


def turns_to_events(turns_df: DataFrame) -> DataFrame:
    """Convert complete messages to an event log. Every row becomes a turn, including duplicates."""
    return turns_df.selectExpr(
        "conv_id", "turn", "bigint(NULL) seq", "'start' kind", "role", "text"
    )


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and checksums to reconcile ``format_conversations`` output with its source.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's newline-terminated
    role and text; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans;
    and ``formatted_chars``. SHA-256 does not support partial aggregation, so a conversation's
    chunks are streamed sequentially through a single task.
    """

    def digest_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        template = ChatTemplate()
        conversations = groupby(iterate_rows(slices), itemgetter(0))
        rows = (
            (conv_id, *_compute_digests(template, chunks))
            for conv_id, chunks in conversations
        )
        while batch := list(islice(rows, 10_000)):
            yield list(zip(*batch))

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return map_partitions(
        sorted_df.select("conv_id", "text", "loss_spans"),
        digest_partition,
        _DIGEST_SCHEMA,
    )


def _compute_digests(template: ChatTemplate, chunks: Iterable[tuple]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, loss_spans in chunks:
        formatted_chars += len(text)
        for role, content in template.parse(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in loss_spans:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _chunk_messages(
    messages: Iterable[Message], piece_chars: int
) -> Iterator[list[Message]]:
    chunk, n_chars = [], 0
    for message in messages:
        chunk.append(message)
        n_chars += (
            len(TURN_START) + len(message.role) + len(message.text) + len(TURN_END)
        )
        if n_chars > piece_chars:
            yield chunk
            chunk, n_chars = [], 0
    if chunk:
        yield chunk
