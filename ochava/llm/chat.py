"""Formatting conversations for training, from a declarative template.

The template is also a finite-state machine, whose state is the role that spoke last. Since that is
all a turn needs to know of the past, a conversation of any length is formatted in independent
parts, each of which is told the state that the part before ended in.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ochava.llm.arrays import iter_text_slices
from ochava.llm.frames import arrow_schema, nested_literal


@dataclass(frozen=True)
class RoleSpec:
    """How a role's turns are marked, and where the machine may go from it.

    Attributes:
        next_roles: The roles that may speak next.
        opens, closes: Whether a conversation may begin or end with this role.
        loss_on_text, loss_on_suffix: Which of its segments the model learns to produce.
    """

    prefix: str
    suffix: str
    next_roles: tuple[str, ...]
    opens: bool = False
    closes: bool = False
    loss_on_text: bool = False
    loss_on_suffix: bool = False


_ROLE_SCHEMA = (
    "struct<prefix: string, suffix: string, next_roles: array<string>, opens: boolean, "
    "closes: boolean, loss_on_text: boolean, loss_on_suffix: boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format. In texts, a backslash after its first character disarms one.

    Attributes:
        stranger: For an unlisted role: what goes before its name, after it, and at the end.
    """

    opening: str
    roles: Mapping[str, RoleSpec]
    stranger: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        prefixes = sorted(
            [self.stranger[0], *(role.prefix for role in self.roles.values())]
        )
        if any(
            longer.startswith(prefix) for prefix, longer in zip(prefixes, prefixes[1:])
        ):
            raise ValueError("no role's prefix may begin with another's")

    @property
    def markers(self) -> list[str]:
        """All control strings."""
        of_roles = (
            marker
            for role in self.roles.values()
            for marker in (role.prefix, role.suffix)
        )
        return sorted({self.opening, *self.stranger, *of_roles})

    def escape(self, text: Column) -> Column:
        """``text`` with its backslashes doubled and no marker left in it."""
        heads = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(text, "|".join([r"\\", *heads]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        """The inverse of :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The roles and texts of a formatted conversation or part."""
        names = {role.prefix: name for name, role in self.roles.items()}
        pieces = re.split(
            f"({'|'.join(map(re.escape, reversed(self.markers)))})", formatted
        )
        for before, marker, after in zip(pieces[::2], pieces[1::2], pieces[2::2]):
            if marker in names or marker == self.stranger[1]:
                yield names.get(marker) or self.unescape(before), self.unescape(after)


INSTRUCT_TEMPLATE = ChatTemplate(
    opening="<s>",
    roles={
        "system": RoleSpec("[SYS]", "[/SYS]", ("user",), opens=True),
        "user": RoleSpec("[INST]", "[/INST]", ("assistant",), opens=True),
        "assistant": RoleSpec(
            "[REPLY]", "</s>", ("user",), closes=True, loss_on_text=True
        ),
    },
)


def _build_turn_segments(
    template: ChatTemplate, role: Column, is_first: Column
) -> Column:
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(
            text.alias("text"), F.coalesce(loss, F.lit(False)).alias("loss")
        )

    before, between, after = map(F.lit, template.stranger)
    prefix = F.coalesce(
        role.prefix, F.concat(before, template.escape(F.col("role")), between)
    )
    return F.array(
        segment(
            F.concat(F.when(is_first, template.opening).otherwise(""), prefix),
            F.lit(False),
        ),
        segment(template.escape(F.col("text")), role.loss_on_text),
        segment(F.coalesce(role.suffix, after), role.loss_on_suffix),
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE, part_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Turns numbered from 0 to below ``part_turns`` make one row, so nearly every row is a ``whole``
    conversation. Further ones continue in rows of their own, which ``turns_before`` puts in order.
    A row has the ``text`` and its ``segments`` with their ``loss`` flags; ``misplaced``, the number
    of turns that the machine does not allow; and ``closed``, whether it may stop after the last.

    Invalid conversations are formatted all the same, for the caller to drop or keep. Null texts and
    roles are empty, and null turn numbers come last. Ties go by role, then text, and repeated rows
    all count. A null ``conv_id`` is one conversation.
    """
    roles = nested_literal(
        {name: vars(role) for name, role in template.roles.items()},
        f"map<string, {_ROLE_SCHEMA}>",
    )
    number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turns = turns.select(
        F.struct("conv_id", F.floor(number / part_turns).alias("number")).alias("part"),
        number.alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )

    conversation = Window.partitionBy("part.conv_id")
    earlier = conversation.orderBy("part.number")
    ends = turns.groupBy("part").agg(
        F.count("*").alias("n"), F.max(F.struct("turn", "role")).alias("last")
    )
    handed_over = ends.select(
        "part",
        F.lag("last.role").over(earlier).alias("entry_state"),
        (F.sum("n").over(earlier) - F.col("n")).alias("entry_place"),
        ((F.count("*").over(conversation) == 1) & (F.col("n") <= part_turns)).alias(
            "whole"
        ),
    )

    # The part determines ``whole``; as a key, it lets a filter on it run before the formatting.
    within = Window.partitionBy("part", "whole").orderBy("turn", "role", "text")
    stepped = turns.join(handed_over, "part").withColumns(
        {
            "state": F.coalesce(F.lag("role").over(within), "entry_state"),
            "step": F.row_number().over(within) - 1,
        }
    )
    role, state = (F.try_element_at(roles, F.col(name)) for name in ("role", "state"))
    is_first = F.col("state").isNull()
    follows = F.array_contains(state.next_roles, F.col("role"))
    allowed = F.when(is_first, role.opens).otherwise(follows)
    emitted = F.struct(
        "step", _build_turn_segments(template, role, is_first).alias("segments")
    )
    # Grouping by step as well bounds a row even if one turn number is repeated without end.
    parts = stepped.groupBy("part", "whole", F.floor(F.col("step") / part_turns)).agg(
        F.min(F.col("entry_place") + F.col("step")).alias("turns_before"),
        F.flatten(F.sort_array(F.collect_list(emitted))["segments"]).alias("segments"),
        F.count_if(~allowed.eqNullSafe(True)).alias("misplaced"),
        F.max_by(role.closes.eqNullSafe(True), "step").alias("closed"),
    )
    text = F.array_join("segments.text", "").alias("text")
    return parts.select(
        "part.conv_id", "turns_before", "whole", text, "segments", "misplaced", "closed"
    )


_CHAT_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean, closed boolean"
)


def _summarize_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterator[dict]
) -> dict:
    said, learned = hashlib.sha256(), hashlib.sha256()
    summary = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "in_order": True,
    }
    for part in parts:
        for role, text in template.parse(part["text"]):
            said.update(f"{role}\n{text}\n".encode())
            summary["n_turns"] += 1
        masked = "".join(
            template.unescape(s["text"]) for s in part["segments"] if s["loss"]
        )
        learned.update(masked.encode())
        summary["loss_chars"] += len(masked)
        summary["formatted_chars"] += len(part["text"])
        summary["in_order"] &= not part["misplaced"]
        summary["closed"] = part["closed"]
    return summary | {
        "turns_sha256": said.hexdigest(),
        "loss_sha256": learned.hexdigest(),
    }


def summarize_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse the output of :func:`format_chats` into counts and digests to compare with the input.

    ``turns_sha256`` covers each role and text, both followed by a line feed; ``loss_sha256`` covers
    the unescaped text under the loss mask. Whole conversations are read where they lie. A digest is
    sequential, so the parts of any other stream through one task, which holds one at a time.
    """
    schema = arrow_schema(_CHAT_SUMMARY_SCHEMA)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part for batch in iter_text_slices(batches) for part in batch.to_pylist()
        )
        chats = (
            _summarize_conversation(template, *chat)
            for chat in groupby(parts, itemgetter("conv_id"))
        )
        for some in batched(chats, 10_000):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    numbered = formatted.withColumn("conv_id", F.col("conv_id").cast("long"))
    split = numbered.where("NOT whole").repartition("conv_id")
    ordered = numbered.where("whole").union(
        split.sortWithinPartitions("conv_id", "turns_before")
    )
    return ordered.mapInArrow(read, _CHAT_SUMMARY_SCHEMA)
