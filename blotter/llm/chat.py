"""Format conversations for fine-tuning: validate role order with a state machine and emit text segments.

The state is the role of the previous turn. A conversation of any length can therefore be split into parts by turn
number, with each part depending only on the last role of the preceding part.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    create_map,
    floor,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    max_by,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from blotter.llm.documents import with_text_join_hint, read_corpus_table, text_or_empty
from blotter.operators.ranking import running_total
from blotter.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, allowed role transitions and loss masking rules for a chat format.

    A turn is rendered as `turn_start`, role, newline, text, `turn_end`, newline. Within a role or text, `escape` is
    doubled and inserted into every control string, so that content cannot inject a turn.
    """

    turn_start: str
    turn_end: str
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]
    loss_roles: tuple[str, ...]
    loss_on_turn_end: bool = False
    other_controls: tuple[str, ...] = ()
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(control) < 2 or {self.escape, "\n"} & {*control}
            for control in self.controls
        ):
            raise ValueError(
                "The escape must be one character, and each control string two or more others on a line"
            )
        suffixes = tuple(
            control[offset:]
            for control in self.controls
            for offset in range(1, len(control))
        )
        if any(control.startswith(suffixes) for control in self.controls):
            raise ValueError(
                "Control strings must not overlap, or a text could complete one that a marker begins"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings reserved for the template."""
        return self.turn_start, self.turn_end, *self.other_controls

    def escaped(self, text: Column) -> Column:
        """Double each escape character and insert one after the first character of each control string."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(
            text, "|".join([re.escape(self.escape), *patterns]), f"$0\\{self.escape}"
        )

    def unescaped(self, text: str) -> str:
        """Reverse `escaped` to restore the original text."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def turns_in(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield `(role, text)` for each turn."""
        start, end, escape = map(
            re.escape, (self.turn_start, self.turn_end, self.escape)
        )
        for role, text in re.findall(
            f"(?s){start}((?:{escape}.|[^\n])*+)\n(.*?){end}\n", formatted_text
        ):
            yield self.unescaped(role), self.unescaped(text)


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
    loss_roles=("assistant",),
    other_controls=("<|endoftext|>",),
)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as ChatML, with loss spans and any turn order validation errors."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = CHATML, part_turns: int = 256
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with the formatted `text`, `loss_spans`, `n_turns` and `problems`.

    Each span has a `start` and a `length` in code points. Concatenating the parts in order gives the full conversation,
    which is valid if no part has `problems`. See `chat_segments` for how malformed rows are handled.
    """
    segments_df = _explode_segments(
        _validate_turns(_assign_parts(turns_df, part_turns), template), template
    )
    segment_window = Window.partitionBy("chat", "part").orderBy("position", "segment")
    offsets_df = segments_df.withColumn(
        "start", F.sum(length("text")).over(segment_window) - length("text")
    )
    span = struct("start", length("text").alias("length"))
    parts_df = offsets_df.groupBy("chat", "part").agg(
        array_join(sort_array(collect_list(struct("start", "text")))["text"], "").alias(
            "text"
        ),
        sort_array(collect_list(when(col("loss"), span))).alias("loss_spans"),
        F.max("position").cast("long").alias("n_turns"),
        sort_array(collect_set("problem")).alias("problems"),
    )
    return parts_df.select("chat.conv_id", "*").drop("chat")


def chat_segments(
    turns_df: DataFrame, template: ChatTemplate = CHATML, part_turns: int = 256
) -> DataFrame:
    """Explode each turn (`conv_id`, `turn`, `role`, `text`) into segments, each with a `text` and a `loss` flag.

    Segment order is given by `part` (about `part_turns` turns each), `position` (1-based turn index within the part)
    and `segment`. Invalid turns are kept and flagged in `problem`: `unknown_role`, `out_of_order`, `bad_turn_number`
    (null or duplicate), or `unfinished` (the final turn's role cannot end a conversation). Validation continues from
    the invalid turn's role. Null turn numbers sort last, with ties broken by role and text. A null role or text is
    treated as empty, rows with a null ID form one conversation, and empty input returns no rows.
    """
    segments_df = _explode_segments(
        _validate_turns(_assign_parts(turns_df, part_turns), template), template
    )
    return segments_df.select("chat.conv_id", "*").drop("chat")


def _assign_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a `part` and wrap `conv_id` in the struct `chat` to make a null-safe join key.

    Parts are derived from turn numbers. Only conversations where duplicate turn numbers cause an oversized part are
    split again using a running row count.
    """
    turn = col("turn").cast("long")
    part = coalesce(call_function("div", turn, lit(part_turns)), lit(2**63 - 1))
    role = coalesce(col("role").cast("string"), lit(""))
    assigned_df = turns_df.select(
        struct("conv_id").alias("chat"),
        part.alias("part"),
        turn,
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    oversized_parts_df = (
        assigned_df.groupBy("chat", "part")
        .count()
        .filter(col("count") > 2 * part_turns)
    )
    skewed_chats_df = materialize_to_parquet(oversized_parts_df.select("chat"))
    if skewed_chats_df.isEmpty():
        return assigned_df
    skewed_chats_df = with_text_join_hint(skewed_chats_df)
    skewed_turns_df = assigned_df.join(skewed_chats_df, "chat", "left_semi").withColumn(
        "one", lit(1)
    )
    numbered_df = running_total(
        skewed_turns_df, "chat", ["part", "turn", "role", "text"], "one"
    )
    reassigned_df = numbered_df.withColumn(
        "part", floor(col("total_before") / part_turns)
    ).select(assigned_df.columns)
    return assigned_df.join(skewed_chats_df, "chat", "left_anti").union(reassigned_df)


def _explode_segments(validated_df: DataFrame, template: ChatTemplate) -> DataFrame:
    is_loss_role = col("role").isin(*template.loss_roles)
    escaped_role = replace(
        template.escaped(col("role")), lit("\n"), lit(f"{template.escape}\n")
    )
    segments = [
        (concat(lit(template.turn_start), escaped_role, lit("\n")), lit(False)),
        (template.escaped(col("text")), is_loss_role),
        (lit(template.turn_end), is_loss_role & lit(template.loss_on_turn_end)),
        (lit("\n"), lit(False)),
    ]
    structs = [
        struct(lit(index).alias("segment"), text.alias("text"), loss.alias("loss"))
        for index, (text, loss) in enumerate(segments)
    ]
    return validated_df.select(
        "chat", "part", "position", "turn", "role", "problem", inline(array(structs))
    )


def _validate_turns(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each turn's `position` and `problem`. The conversation-level window processes only one turn per part."""
    sort_keys = [isnull("turn"), col("turn"), col("role")]
    chat_window = Window.partitionBy("chat").orderBy("part")
    turn_and_role = struct("turn", "role")
    parts_df = turns_df.groupBy("chat", "part").agg(
        max_by(turn_and_role, struct(*sort_keys)).alias("exit")
    )
    boundaries_df = parts_df.select(
        "chat",
        "part",
        lag("exit").over(chat_window).alias("entry"),
        lead("part").over(chat_window).alias("next_part"),
    )

    part_window = Window.partitionBy("chat", "part").orderBy(*sort_keys, "text")
    previous_turn = coalesce(lag(turn_and_role).over(part_window), "entry")
    state, role = previous_turn["role"], col("role")
    transitions = create_map(
        *(
            lit(item)
            for source, targets in template.next_roles.items()
            for item in (source, list(targets))
        )
    )
    allowed_roles = when(isnull(state), lit(list(template.first_roles))).otherwise(
        try_element_at(transitions, state)
    )
    known_roles = {
        *template.first_roles,
        *(target for targets in template.next_roles.values() for target in targets),
    }
    is_last = isnull(lead("role").over(part_window)) & isnull("next_part")
    problem = (
        when(~role.isin(*sorted(known_roles)), "unknown_role")
        .when(
            isnull("turn") | (col("turn") == previous_turn["turn"]), "bad_turn_number"
        )
        .when(~array_contains(allowed_roles, role), "out_of_order")
        .when(is_last & ~role.isin(*template.last_roles), "unfinished")
    )
    return turns_df.join(boundaries_df, ["chat", "part"]).withColumns(
        {"position": row_number().over(part_window), "problem": problem}
    )
