"""Build preference records (a prompt and two masked completions) from conversation pairs.

Both inputs have the columns ``conv_id``, ``turn``, ``role`` and ``text``. The conversations are
compared by turn number, and their common prefix is rendered once as the prompt. The remaining turns
on each side form its completion, with a loss mask of character spans covering the assistant's text
and end marker. Spans are computed from turn lengths, so a marker embedded in the text cannot shift
them.

Turns are shuffled once to group them into records, where the two sides are compared. Each record
covers a bounded range of turn numbers, and longer conversations continue in additional ``piece``
rows, so a task only collects one range into a record. The divergence point of these long pairs is
precomputed by aggregating over turn digests.

Edge cases: null text is treated as empty, a null role becomes ``unknown``, and a null turn number
sorts first. Null is a valid conversation id. Duplicate rows are removed, and distinct rows with the
same turn number are ordered by role and text. If the sides are identical, or one is missing, a
completion is empty and the record is not ``usable``. Empty input produces no rows. Other columns
are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import summarize, union_all
from bordereau.sources.workspace import materialize

TURNS_PER_PIECE = 1024
SIDES = ("chosen", "rejected")

_SPANS_SCHEMA = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, ChatML by default. Only ``trained_role`` turns contribute to the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_marker: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(F.transform(turns, self._rendered), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the rendered text's loss spans in 0-based code points, ``stop`` exclusive."""

        def add_turn(acc: Column, turn: Column) -> Column:
            end = acc["end"] + F.length(self._rendered(turn))
            start = acc["end"] + F.length(self._header(turn))
            stop = end - len(self.after_turn)
            span = F.struct(start.alias("start"), stop.alias("stop"))
            appended = F.array_append(acc["spans"], span)
            spans = F.when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        initial = F.struct(
            F.lit(0).alias("end"), F.array().cast(_SPANS_SCHEMA).alias("spans")
        )
        return F.aggregate(turns, initial, add_turn)["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def _rendered(self, turn: Column) -> Column:
        return F.concat(
            self._header(turn), turn["text"], F.lit(self.end_marker + self.after_turn)
        )


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    piece_turns: int = TURNS_PER_PIECE,
) -> DataFrame:
    """Return one record per ``conv_id`` and ``piece`` (turn number divided by ``piece_turns``).

    Each has ``prompt``, ``n_prompt_turns``, the ``chosen`` and ``rejected`` completions, a
    ``_mask`` of loss spans for each, and ``usable`` (true if both sides have a turn to train on).
    """
    turns = union_all(
        [_normalize_turns(chosen, "chosen"), _normalize_turns(rejected, "rejected")]
    )
    piece_expr = f"greatest(turn, 0) DIV {piece_turns:d} AS piece"
    turns_expr = (
        "sort_array(collect_set(struct(turn, role, text)) FILTER (WHERE side = '{}'))"
    )
    pieces = summarize(
        turns,
        ["conv_id", piece_expr],
        **{side: turns_expr.format(side) for side in SIDES},
    )
    outlines = materialize(
        _aggregate_outlines(_filter_long_pairs(turns, piece_turns), template),
        "outlines",
    )
    joined = pieces.join(
        broadcast_if_small(outlines), F.expr("conv_id <=> pair_id"), "left"
    )
    with_outline = joined.withColumn(
        "outline", F.coalesce("outline", _record_outline(template))
    )
    divergence_turn = F.col("outline.parting")

    def filter_turns(side: str, shared: bool) -> Column:
        return F.filter(
            side,
            lambda turn: F.coalesce(turn["turn"] < divergence_turn, F.lit(True))
            == shared,
        )

    prompt = filter_turns("chosen", shared=True)
    chosen_has_loss, rejected_has_loss = (
        F.col(f"outline.last_{side}") >= divergence_turn for side in SIDES
    )
    return with_outline.select(
        "conv_id",
        "piece",
        F.size(prompt).alias("n_prompt_turns"),
        template.render(prompt).alias("prompt"),
        *(
            template.render(filter_turns(side, shared=False)).alias(side)
            for side in SIDES
        ),
        *(
            template.loss_spans(filter_turns(side, shared=False)).alias(f"{side}_mask")
            for side in SIDES
        ),
        F.coalesce(chosen_has_loss & rejected_has_loss, F.lit(False)).alias("usable"),
    )


def _normalize_turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.selectExpr(
        "conv_id",
        f"coalesce(CAST(turn AS BIGINT), {-(2**63)}L) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
        f"'{side}' AS side",
    )


def _record_outline(template: ChatTemplate) -> Column:
    """Return a record's first differing turn number and each side's last trained one, or null."""

    def differing_turn(left: Column, right: Column) -> Column:
        return F.when(~left.eqNullSafe(right), F.least(left["turn"], right["turn"]))

    def last_trained_turn(side: str) -> Column:
        trained_turns = F.filter(
            side, lambda turn: turn["role"] == template.trained_role
        )
        return F.array_max(trained_turns["turn"]).alias(f"last_{side}")

    divergence_turn = F.array_min(F.zip_with(*SIDES, differing_turn)).alias("parting")
    return F.struct(divergence_turn, *map(last_trained_turn, SIDES))


def _filter_long_pairs(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Return all turns of the conversation pairs that extend past the first piece."""
    overflow_ids = turns.filter(F.col("turn") >= piece_turns).selectExpr(
        "conv_id AS pair_id"
    )
    pair_ids = materialize(overflow_ids.distinct(), "long-pairs")
    return turns.join(
        broadcast_if_small(pair_ids), F.expr("conv_id <=> pair_id"), "semi"
    )


def _aggregate_outlines(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute each pair's ``outline`` (see :func:`_record_outline`) without collecting turns."""
    turn_digests = summarize(
        turns.withColumn("trained", F.col("role") == template.trained_role),
        ["conv_id", "turn", "trained", "role", "unhex(md5(text)) AS content"],
        **{side: f"bool_or(side = '{side}')" for side in SIDES},
    )
    pairs = summarize(
        turn_digests,
        ["conv_id AS pair_id"],
        parting="min(turn) FILTER (WHERE chosen != rejected)",
        **{
            f"last_{side}": f"max(turn) FILTER (WHERE trained AND {side})"
            for side in SIDES
        },
    )
    return pairs.selectExpr(
        "pair_id", "struct(parting, last_chosen, last_rejected) AS outline"
    )
