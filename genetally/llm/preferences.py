"""Format preference pairs for DPO training: a shared prompt with a chosen and a rejected completion.

Only built-in Spark expressions are used, and the texts are shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    length,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from genetally.functions.general import alias_columns
from genetally.operators.joins import Lookup

_SIDES = ("chosen", "rejected")
_SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `before_role`, the role, `after_role`, the text, `end_of_turn` and `separator`.

    The defaults follow ChatML. The loss mask covers the text and `end_of_turn` of each `trained_role` turn.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, role: Column) -> Column:
        return concat(lit(self.before_role), role, lit(self.after_role))

    def render(self, turns: Column) -> Column:
        suffix = lit(self.end_of_turn + self.separator)
        return array_join(
            transform(
                turns, lambda turn: concat(self.header(turn.role), turn.text, suffix)
            ),
            "",
        )

    def loss_mask(self, turns: Column) -> Column:
        """Compute the loss spans of `render(turns)` from lengths, so special tokens in a text cannot shift them."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc.length + length(self.header(turn.role))
            end = start + length(turn.text) + len(self.end_of_turn)
            extended_spans = array_append(
                acc.spans, struct(*alias_columns(start=start, end=end))
            )
            spans = when(turn.role == self.trained_role, extended_spans).otherwise(
                acc.spans
            )
            return struct(*alias_columns(length=end + len(self.separator), spans=spans))

        initial_state = struct(
            *alias_columns(length=lit(0), spans=array().cast(_SPANS_SCHEMA))
        )
        return aggregate(turns, initial_state, add_turn).spans


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 512,
    id_column: str = "conv_id",
) -> DataFrame:
    """Pair two DataFrames of turns (id, `turn`, `role`, `text`) by id and render each pair.

    - `prompt`, `prompt_turns`: the longest common prefix of turns, compared by role and text and rendered once.
    - `chosen`, `rejected`: the rest of each conversation.
    - `chosen_mask`, `rejected_mask`: their loss spans, as end-exclusive code point offsets.
    - `status`: `ok` if both sides have a loss span; otherwise `unpaired` if one side has no turns, `identical` if the
      sides are equal, or `no_response`. These pairs are kept for the caller to filter.

    A pair normally produces one row, with `part` 0. To avoid having to fit a whole conversation in one task, turns
    numbered `turns_per_part` or higher go into additional parts, which requires both sides to use the same numbering.
    Concatenating the parts in order gives the full text, and each mask is relative to its own part.

    A null text is treated as empty and a null role as `unknown_role`. Turns with a null number sort first in part 0.
    Identical rows are deduplicated, and turns with the same number are ordered by role and text. A null id is treated
    as a regular key. Other columns are ignored, and empty input produces empty output.
    """
    fields = alias_columns(
        pair=struct(col(id_column).alias("id")),
        part=zeroifnull(
            call_function("div", col("turn").cast("long"), lit(turns_per_part))
        ),
        turn=col("turn").cast("long"),
        role=coalesce("role", lit(template.unknown_role)),
        text=coalesce("text", lit("")),
    )
    turns = chosen.select(*fields, lit("chosen").alias("side")).union(
        rejected.select(*fields, lit("rejected"))
    )
    parts = _summarize_multipart_pairs(turns, template).join(
        _parts(turns), ["pair"], "left", spread_by="part"
    )
    summary = coalesce("outline", _summarize_part(template))

    status = (
        when(~(summary.has_chosen & summary.has_rejected), "unpaired")
        .when(summary.fork.isNull(), "identical")
        .when(
            (summary.last_chosen >= summary.fork)
            & (summary.last_rejected >= summary.fork),
            "ok",
        )
        .otherwise("no_response")
    )
    prompt_turns = when(col("part") > summary.fork.part, 0).otherwise(col("n_equal"))
    completions = {
        side: F.slice(side, col("prompt_turns") + 1, size(side)) for side in _SIDES
    }
    return parts.withColumns({"prompt_turns": prompt_turns, "status": status}).select(
        col("pair.id").alias(id_column),
        "part",
        "prompt_turns",
        template.render(F.slice("chosen", 1, "prompt_turns")).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        "status",
    )


def _parts(turns: DataFrame) -> DataFrame:
    """Collect each side's distinct, sorted turns per `pair` and `part`, with their common prefix length `n_equal`."""
    side_turns = {
        side: when(col("side") == side, struct("turn", "role", "text"))
        for side in _SIDES
    }
    parts = turns.groupBy("pair", "part").agg(
        *(sort_array(collect_set(side_turns[s])).alias(s) for s in _SIDES)
    )
    matches = zip_with(
        *_SIDES, lambda x, y: x.role.eqNullSafe(y.role) & x.text.eqNullSafe(y.text)
    )
    return parts.withColumn(
        "n_equal", (array_position(array_append(matches, False), False) - 1).cast("int")
    )


def _summarize_part(template: ChatTemplate) -> Column:
    """Return where a part's sides diverge (`fork`), whether each has turns, and its last `trained_role` position."""

    def make_position(index: Column) -> Column:
        return struct("part", index.cast("int").alias("place"))

    summary = {
        "fork": when(
            greatest(*map(size, _SIDES)) > col("n_equal"), make_position(col("n_equal"))
        )
    }
    for side in _SIDES:
        offset_from_end = array_position(reverse(col(side).role), template.trained_role)
        summary[f"has_{side}"] = size(side) > 0
        summary[f"last_{side}"] = when(
            offset_from_end > 0, make_position(size(side) - offset_from_end)
        )
    return struct(*alias_columns(**summary))


def _summarize_multipart_pairs(turns: DataFrame, template: ChatTemplate) -> Lookup:
    """Aggregate the part summaries into one `outline` for each pair with a part other than 0."""
    multipart_pairs = Lookup.stored(
        turns.where(col("part") != 0).select("pair").distinct(), "long-pairs"
    )
    parts = _parts(
        multipart_pairs.join(
            turns, ["pair"], "left_semi", spread_by="part", stored=True
        )
    )
    summary = _summarize_part(template)
    aggs = {
        f"{prefix}_{side}": F.max(summary[f"{prefix}_{side}"])
        for side in _SIDES
        for prefix in ("has", "last")
    }
    summaries = parts.groupBy("pair").agg(
        struct(*alias_columns(fork=F.min(summary.fork), **aggs)).alias("outline")
    )
    return Lookup.stored(summaries, "long-outlines")
