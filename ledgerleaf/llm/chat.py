"""Format conversations as training windows that fit a token budget.

Prefix sums of token counts give each turn its offset in the conversation. Windows are packed
greedily with whole turns. Each window after the first starts with the conversation's system turn
and recent history. The loss mask covers an assistant turn only in the first window containing it.

The prefix sums also split a long conversation into *sections* of a few dozen windows, each packed
independently, so no task has to hold a whole conversation. Only native Spark expressions are used.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from ledgerleaf.llm.columns import bind_once, named, prefix_scan, text_of
from ledgerleaf.operators.ordered import (
    WindowMeasure,
    row_number,
    running_sum,
    cumulative_frame,
    with_measures,
)
from ledgerleaf.operators.skew import Slices

SYSTEM = "system"
ASSISTANT = "assistant"

_TOKEN_ESTIMATE_PATTERN = r"[\p{L}\p{M}]{1,6}|\p{N}{1,3}|\S"
_TURN_OVERHEAD_TOKENS = 4
_WINDOWS_PER_SECTION = 32
_MAX_TURN_POSITION = 2**63 - 1
_FENCE_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker or ``reserved`` string. This prevents text from injecting a turn, and
    removing the escape characters restores the original.
    """

    turn_start: str = "<s>[INST]"
    text_start: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        if len({self.turn_start, self.text_start, self.turn_end}) < 3:
            raise ValueError("The three markers of a template must differ.")
        for first, second in product(self.control_strings, repeat=2):
            if len(first) < 2 or "\\" in first:
                raise ValueError(
                    f"{first!r} needs two characters or more, and no backslash."
                )
            min_length = min(len(first), len(second))
            if any(first.endswith(second[:size]) for size in range(1, min_length)):
                raise ValueError(
                    f"The end of {first!r} can be taken for the start of {second!r}."
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings that must be escaped in roles and texts."""
        return (*self.reserved, self.turn_start, self.text_start, self.turn_end)

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for control in self.control_strings:
            text = replace(text, lit(control), lit(f"{control[0]}\\{control[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Remove the escape characters added by ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted window into an array of turns with ``role`` and ``text`` fields."""
        start, middle, end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        pattern = lit(f"(?s){start}(.*?){middle}(.*?){end}")
        return zip_with(
            regexp_extract_all(formatted, pattern, 1),
            regexp_extract_all(formatted, pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by a window's loss mask."""
        span_texts = transform(
            loss_spans,
            lambda span: substring(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(array_join(span_texts, ""))


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits on total tokens and on the turns and tokens repeated as history."""

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.max_tokens or self.history_turns < 0:
            raise ValueError(
                "History must not be negative, and must be smaller than the window."
            )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    budget: TokenBudget = TokenBudget(),
    tokens_col: str | None = None,
) -> DataFrame:
    """Pack turns (``conv_id``, ``turn``, ``role``, ``text``) into one row per training window.

    Each row has ``conv_id``, ``first_turn`` (the 1-based position of the first new turn),
    ``n_turns``, ``n_repeated`` (the number of leading repeated turns), ``n_tokens``, the formatted
    ``text``, and the ``loss_spans`` of new assistant texts in code points, end exclusive.

    ``tokens_col`` optionally supplies exact token counts; missing counts are estimated from the
    text. Turns are never truncated: an oversized turn gets its own window, flagged
    ``over_budget``. A system turn is repeated in every window only if it opens the conversation.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces an empty result.
    """
    sections = _group_into_sections(
        _with_prefix_sums(turns, tokens_col), template, budget
    )
    windows = sections.select(
        "conv_id", inline(_build_windows(col("turns"), col("system"), budget))
    )
    n_tokens = aggregate(
        "turns", lit(0).cast("long"), lambda acc, t: acc + t["end"] - t["start"]
    )
    return windows.select(
        "conv_id",
        "first_turn",
        F.size("turns").alias("n_turns"),
        "n_repeated",
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.max_tokens).alias("over_budget"),
        array_join("turns.formatted", "").alias("text"),
        _compute_loss_spans(col("turns"), col("n_repeated"), template).alias(
            "loss_spans"
        ),
    )


def _with_prefix_sums(turns: DataFrame, tokens_col: str | None) -> DataFrame:
    """Add ``position``, the cumulative token count ``end``, and the ``opening`` system turn."""
    role, text = text_of("role"), text_of("text")
    tokens = regexp_count(text, lit(_TOKEN_ESTIMATE_PATTERN)).cast("long")
    if tokens_col:
        tokens = when(named(tokens_col) >= 0, named(tokens_col).cast("long")).otherwise(
            tokens
        )
    df = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN_POSITION)).alias("place"),
        role.alias("role"),
        left(text, lit(_FENCE_CHARS)).alias("beginning"),
        text.alias("text"),
        (tokens + _TURN_OVERHEAD_TOKENS).alias("tokens"),
    )
    slices = Slices.fit(df, ["conv_id"], ["place", "role", "beginning"])
    if not slices.any_hot:
        df = df.repartition("conv_id")  # Grouping by section reuses this shuffle.

    system_cols = (
        when(col("role") == SYSTEM, col(c)).alias(c) for c in ("text", "tokens")
    )
    system = struct(*system_cols)
    opening = WindowMeasure(
        within=lambda window: F.first(system).over(cumulative_frame(window)),
        summary=lambda sort_key: min_by(system, sort_key),
        carried=lambda first_rows, window: F.first(first_rows).over(
            cumulative_frame(window)
        ),
        combine=lambda local, carried: coalesce(carried, local),
    )
    measures = {
        "position": row_number(),
        "end": running_sum(col("tokens")),
        "opening": opening,
    }
    return with_measures(
        df, ["conv_id"], ["place", "role", "text", "tokens"], measures, slices
    )


def _format_turn(
    template: ChatTemplate,
    position: Column,
    end: Column,
    tokens: Column,
    role: Column,
    text: Column,
) -> Column:
    """Build a struct with the formatted turn, its token span and its loss target length."""
    body = template.escape(text)
    header = concat(
        lit(template.turn_start), template.escape(role), lit(template.text_start)
    )
    return struct(
        position.cast("long").alias("position"),
        (end - tokens).alias("start"),
        end.alias("end"),
        when(role == ASSISTANT, length(body)).otherwise(0).alias("target_chars"),
        concat(header, body, lit(template.turn_end)).alias("formatted"),
    )


def _group_into_sections(
    turns: DataFrame, template: ChatTemplate, budget: TokenBudget
) -> DataFrame:
    """Collect each section's sorted ``turns`` and the ``system`` turn to retain, if any.

    A turn belongs to the section in which it starts. Turns near the end of a section are also
    replicated to the next section as history, flagged ``is_lent``.
    """
    section_size = _WINDOWS_PER_SECTION * budget.max_tokens
    first_section = expr(f"(`end` - tokens) div {section_size}")
    last_section = expr(
        f"(`end` - tokens + {budget.history_tokens}) div {section_size}"
    )
    turn = _format_turn(
        template, *map(col, ["position", "end", "tokens", "role", "text"])
    )
    text = col("opening.text")
    tokens = col("opening.tokens")
    system = _format_turn(template, lit(1), tokens, tokens, lit(SYSTEM), text)
    return (
        turns.withColumn("section", explode(sequence(first_section, last_section)))
        .withColumn(
            "member", turn.withField("is_lent", col("section") != first_section)
        )
        .groupBy("conv_id", "section")
        .agg(
            sort_array(collect_list("member")).alias("turns"),
            F.first("opening").alias("opening"),
        )
        .withColumn(
            "system", when(text.isNotNull(), system.withField("is_lent", lit(True)))
        )
    )


def _compute_window_offsets(
    turns: Column, system: Column, budget: TokenBudget
) -> Column:
    """Compute the token offsets where each window's ``history`` and ``new`` turns start."""
    system_tokens = coalesce(system["end"], lit(0))

    def start_window_at(turn: Column) -> Column:
        reserved = least(system_tokens, turn["start"])
        capacity = budget.max_tokens - reserved
        min_start = greatest(
            reserved, turn["start"] - budget.history_tokens, turn["end"] - capacity
        )
        history_candidates = F.filter(
            turns,
            lambda other: (other["start"] >= min_start)
            & (other["position"] >= turn["position"] - budget.history_turns),
        )
        return bind_once(
            least(turn["start"], get(history_candidates, 0)["start"]),
            lambda history_start: struct(
                turn["position"].alias("first_turn"),
                history_start.alias("history"),
                turn["start"].alias("new"),
                (history_start + capacity).alias("full_at"),
            ),
        )

    def add_turn(windows: Column, turn: Column) -> Column:
        follows_system = (
            system.isNotNull() & (turn["position"] == 2) & (F.size(windows) > 0)
        )
        fits = turn["end"] <= try_element_at(windows, lit(-1))["full_at"]
        return when(fits | follows_system, windows).otherwise(
            concat(windows, array(start_window_at(turn)))
        )

    empty_offsets = array().cast(
        "array<struct<first_turn: bigint, history: bigint, new: bigint, full_at: bigint>>"
    )
    return aggregate(
        F.filter(turns, lambda turn: ~turn["is_lent"]), empty_offsets, add_turn
    )


def _build_windows(turns: Column, system: Column, budget: TokenBudget) -> Column:
    """Build a section's windows as structs of ``first_turn``, ``n_repeated`` and ``turns``."""

    def filter_by_start(low: Column, high: Column) -> Column:
        return F.filter(
            turns, lambda turn: (low <= turn["start"]) & (turn["start"] < high)
        )

    def build_window(bounds: Column, next_bounds: Column) -> Column:
        system_prefix = F.filter(
            array(system), lambda turn: turn["start"] < bounds["new"]
        )
        repeated = concat(
            system_prefix, filter_by_start(bounds["history"], bounds["new"])
        )
        new = filter_by_start(
            bounds["new"], coalesce(next_bounds["new"], lit(_MAX_TURN_POSITION))
        )
        return struct(
            bounds["first_turn"].alias("first_turn"),
            F.size(repeated).alias("n_repeated"),
            concat(repeated, new).alias("turns"),
        )

    return bind_once(
        _compute_window_offsets(turns, system, budget),
        lambda offsets: transform(
            offsets, lambda x, i: build_window(x, get(offsets, i + 1))
        ),
    )


def _compute_loss_spans(
    turns: Column, n_repeated: Column, template: ChatTemplate
) -> Column:
    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.turn_end)
        return struct((end - turn["target_chars"]).alias("start"), end.alias("end"))

    turn_ends = prefix_scan(transform(turns, lambda turn: length(turn["formatted"])))
    return F.filter(
        zip_with(turns, turn_ends, build_span),
        lambda span, i: (i >= n_repeated) & (span["start"] < span["end"]),
    )
