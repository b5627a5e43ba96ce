"""Format conversations as training text with a loss mask, and validate their turn order.

A ``ChatTemplate`` defines a finite-state machine over turn roles. Each turn advances the state and
emits three segments: an opening marker, the escaped text and a closing marker. Long conversations
are split into chunks that are processed in separate tasks. Each chunk records its end state for
every possible start state, and composing these mappings gives the conversation's final state.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURNS_PER_CHUNK = 256
REJECTED_STATE = "rejected"

_ROWS_PER_BATCH = 128
_CHUNK_SCHEMA = (
    "conv_id long, block long, part int, n_turns long, moves map<string, string>,"
    " segments array<struct<text: string, loss: boolean>>"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


@dataclass(frozen=True)
class RoleFormat:
    """A role's opening and closing markers, with loss flags for its text and closing marker."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Formatting rules and allowed role order for conversation turns.

    ``transitions`` maps a state and a role to the next state, and its first key is the initial
    state. Any undefined transition leads to the terminal rejected state. A role missing from
    ``roles`` is formatted as its name, ``name_end`` and its text, wrapped in the markers of
    ``other``. In names and texts, ``&`` and the first character of any marker are escaped as
    numeric character references such as ``&#91;`` to prevent turn injection.
    """

    roles: Mapping[str, RoleFormat]
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]
    other: RoleFormat = RoleFormat("[ROLE]", "[/TURN]")
    name_end: str = "[/ROLE]"

    def __post_init__(self):
        openings = [
            role_format.opening for role_format in (*self.roles.values(), self.other)
        ]
        first_chars = {marker[:1] for marker in self._markers}
        if (
            len(set(openings)) < len(openings)
            or any(
                re.match(r"[#\d;]|.*&|$", marker, re.DOTALL) for marker in self._markers
            )
            or any(first_chars & set(marker[1:]) for marker in self._markers)
            or any(a.startswith(b) for a, b in itertools.permutations(self._markers, 2))
        ):
            raise ValueError(
                "markers could be mistaken for each other or for an escape"
            )
        target_states = {
            state for edges in self.transitions.values() for state in edges.values()
        }
        if unknown_states := (target_states | self.accepting) - self.transitions.keys():
            raise ValueError(
                f"states without an entry in transitions: {sorted(unknown_states)}"
            )

    def step(self, state: str, role: str) -> str:
        return self.transitions.get(state, {}).get(role, REJECTED_STATE)

    def emit(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Return the segments of one turn with their loss flags."""
        role_format = self.roles.get(role, self.other)
        label = "" if role in self.roles else self.escape(role) + self.name_end
        return [
            (role_format.opening + label, False),
            (self.escape(text), role_format.loss),
            (role_format.closing, role_format.loss_on_closing),
        ]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a formatted string."""
        role_by_opening = {
            role_format.opening: role for role, role_format in self.roles.items()
        }
        parts = iter(self._any_marker.split(formatted)[1:])
        for opening in parts:
            role = role_by_opening.get(opening)
            if role is None:
                role, _ = self.unescape(next(parts)), next(parts)
            text, _, _ = itertools.islice(parts, 3)
            yield role, self.unescape(text)

    def escape(self, text: str) -> str:
        text = text.replace("&", "&#38;")
        return self._any_marker.sub(
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"&#(\d+);", lambda match: chr(int(match[1])), text)

    @cached_property
    def _markers(self) -> set[str]:
        formats = (*self.roles.values(), self.other)
        return {
            self.name_end,
            *(marker for fmt in formats for marker in (fmt.opening, fmt.closing)),
        }

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self._markers))})")


INSTRUCT_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("<s>", "</s>", loss=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format turns into chunks of at most ``piece_turns``, with ``segments`` (``text``, ``loss``).

    ``turns`` must have ``conv_id``, an integer ``turn``, ``role`` and ``text``. Order chunks by
    ``block`` and ``part`` to reassemble a conversation; most fit in one chunk. Every row is
    formatted, even if ``validate_conversations`` rejects the order, and duplicates are kept. Ties
    are broken by role and text, null turns sort last, null roles and texts become empty strings,
    and rows with a null ``conv_id`` form a single conversation.
    """
    block = F.coalesce(F.expr(f"turn div {piece_turns}"), F.lit(2**63 - 1)).alias(
        "block"
    )
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    df = turns.select(F.col("conv_id").cast("long"), block, "turn", *filled_cols)
    df = df.repartition("conv_id", "block")
    df = df.sortWithinPartitions(
        "conv_id", "block", F.asc_nulls_last("turn"), "role", "text"
    )

    def format_partition(rows: Iterable[dict]) -> Iterator[tuple]:
        for (conv_id, block), group in itertools.groupby(
            rows, itemgetter("conv_id", "block")
        ):
            for part, chunk in enumerate(itertools.batched(group, piece_turns)):
                state_map, segments = {
                    state: state for state in template.transitions
                }, []
                for row in chunk:
                    state_map = {
                        start: template.step(state, row["role"])
                        for start, state in state_map.items()
                    }
                    segments += template.emit(row["role"], row["text"])
                yield conv_id, block, part, len(chunk), state_map, segments

    return _map_partitions(df, format_partition, _CHUNK_SCHEMA)


def validate_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return the ``final_state`` and a ``valid`` flag per ``conv_id``, without reading ``text``."""
    roles = turns.select("conv_id", "turn", "role", F.lit("").alias("text"))
    chunks = format_conversations(roles, template, piece_turns)
    chunk_struct = F.struct("block", "part", F.map_entries("moves").alias("moves"))
    final_state = F.aggregate(
        F.sort_array(F.collect_list(chunk_struct))["moves"],
        F.lit(next(iter(template.transitions))),
        lambda state, entries: F.coalesce(
            F.map_from_entries(entries)[state], F.lit(REJECTED_STATE)
        ),
    )
    states = chunks.groupBy("conv_id").agg(final_state.alias("final_state"))
    return states.withColumn("valid", F.col("final_state").isin(*template.accepting))


def audit_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format and validate ``turns``, returning round-trip digests and validity per conversation."""
    digests = parse_and_digest(format_conversations(turns, template), template)
    validation = validate_conversations(turns, template).withColumnRenamed(
        "conv_id", "judged"
    )
    return digests.join(validation, F.expr("conv_id <=> judged")).drop("judged")


def parse_and_digest(
    chunks: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse and hash formatted chunks so callers can verify that nothing was lost or injected.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Hashing is
    sequential, so a conversation's chunks are streamed in order through a single task.
    """

    def digest_partition(rows: Iterable[dict]) -> Iterator[tuple]:
        for conv_id, group in itertools.groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for segments in map(itemgetter("segments"), group):
                formatted = "".join(segment["text"] for segment in segments)
                formatted_chars += len(formatted)
                for role, text in template.parse(formatted):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    template.unescape(x["text"]) for x in segments if x["loss"]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    partitioned = chunks.drop("moves").repartition("conv_id")
    return _map_partitions(
        partitioned.sortWithinPartitions("conv_id", "block", "part"),
        digest_partition,
        _DIGEST_SCHEMA,
    )


def _map_partitions(df: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Stream each partition through ``func`` (dicts in, tuples out) in small Arrow batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema_ddl)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        for output_rows in itertools.batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_batches, schema_ddl)
