"""Format conversations as training windows under a token budget, using only DataFrame operations.

Prefix sums of token counts give each turn an offset within its conversation, and the offsets are
bucketed into slots based on the window capacity. A window contains whole turns: the system turn, a
bounded history of preceding turns, and the turns that start in its slot. Only the last group are
training targets, so the loss mask covers each assistant text exactly once. Example window::

    <s><<SYS>>Be brief.<</SYS>>[INST]Hello?[/INST][REPLY]Hi.</s>[ROLE]tool[SAYS]42[/ROLE]
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    floor,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from pumpcast.llm.rows import valid_utf8_text

# Chat template control strings. Roles without dedicated markers are written by name in the turn.
BEGIN = "<s>"
MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
_OPENINGS, _CLOSINGS = zip(*MARKERS.values())
CONTROL_STRINGS = (BEGIN, *_OPENINGS, *_CLOSINGS, ROLE, SAYS, END_ROLE)

# Prefix sums are computed within sections of this many turn numbers, then across the section
# totals, so that no single task has to process all of a very long conversation.
SECTION_TURNS = 4096
# Grouping by all of these keys, rather than the id alone, reuses the partitioning and avoids a shuffle.
_CONVERSATION = ("section", "in_one_section", "conv_id")


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, and double existing backslashes."""
    first_characters = [
        f"{re.escape(string[0])}(?={re.escape(string[1:])})"
        for string in CONTROL_STRINGS
    ]
    return regexp_replace(
        text, r"(?=[\\<\[])(\\|" + "|".join(first_characters) + ")", r"$1\\"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate the token count as one per alphanumeric run and one per other non-whitespace character."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]+|\S"))


def _add_turn_offsets(
    conversations: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Add the conversation's ``system`` prompt to each turn, and a ``start`` token offset from the prompt's end."""
    text = valid_utf8_text("text")
    turns = conversations.select(
        struct("conv_id", floor(col("turn") / SECTION_TURNS).alias("number")).alias(
            "section"
        ),
        "turn",
        valid_utf8_text("role").alias("role"),
        text.alias("text"),
        (count_tokens(text).cast("long") + len(MARKERS["user"])).alias("tokens"),
    )
    sections = turns.groupBy("section").agg(
        F.sum("tokens").alias("total"),
        expr(
            "min(struct(turn, role, if(role = 'system', struct(text, tokens), NULL) AS system)) AS first"
        ),
    )
    by_conversation = Window.partitionBy("section.conv_id").orderBy(
        asc_nulls_last("section.number")
    )
    section_offsets = sections.select(
        "section",
        (F.sum("total").over(by_conversation) - col("total")).alias("base"),
        first("first.system").over(by_conversation).alias("system"),
        (count("*").over(Window.partitionBy("section.conv_id")) == 1).alias(
            "in_one_section"
        ),
    )
    by_section = Window.partitionBy("section", "in_one_section").orderBy(
        "turn", "role", "text"
    )
    offset_in_section = F.sum("tokens").over(
        by_section.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("tokens")
    system_tokens = coalesce("system.tokens", lit(0))
    return turns.join(section_offsets, "section").select(
        "section",
        "in_one_section",
        "section.conv_id",
        "role",
        "text",
        "tokens",
        (col("base") + offset_in_section - system_tokens).alias("start"),
        col("system.text").alias("system"),
        system_tokens.alias("system_tokens"),
    )


def _group_turns_into_windows(
    turns_with_offsets: DataFrame, budget: int, history: int
) -> DataFrame:
    """Return one row per window, with its ordered ``turns`` and a ``repeated`` flag on each turn."""
    capacity = f"greatest({budget - 1} - system_tokens, {budget // 2})"
    stride = f"({capacity} - {history})"
    primary_slot = f"greatest(start - {history}, 0) div {stride}"
    # A turn near the end of its slot is also assigned to the next slot as history.
    last_slot = f"greatest(start, 0) div {stride}"
    slot_turns = turns_with_offsets.selectExpr(
        "*", f"explode(sequence({primary_slot}, {last_slot})) AS slot"
    )
    slots = slot_turns.groupBy(*_CONVERSATION, "slot", "system", "system_tokens").agg(
        sort_array(collect_list(struct("start", "role", "text", "tokens"))).alias(
            "turns"
        ),
        expr("greatest(min(start), 0) AS first_start"),
        expr(f"min(if(slot = {primary_slot}, start, NULL)) AS own_start"),
        expr("max(start) AS last_start"),
        expr("max(start + tokens) AS last_end"),
    )
    # Only a slot's last turn can overflow the capacity, in which case it gets a separate window.
    spans = slots.filter("own_start IS NOT NULL").selectExpr(
        "*",
        f"""inline(if(
            last_end - first_start > {capacity} AND last_start > greatest(own_start, 0),
            array(struct(own_start AS low, last_start AS high), struct(last_start AS low, last_end AS high)),
            array(struct(own_start AS low, last_end AS high))
        ))""",
    )
    history_start = f"least(low, greatest(low - {history}, high - {capacity}, 0))"
    return spans.selectExpr(
        *_CONVERSATION,
        "low + system_tokens AS token_offset",
        f"""concat(
            filter(
                array(struct('system' AS role, system AS text, system_tokens AS tokens, true AS repeated)),
                t -> t.text IS NOT NULL AND low >= 0
            ),
            transform(
                filter(turns, t -> t.start >= {history_start} AND t.start < high),
                t -> struct(t.role AS role, t.text AS text, t.tokens AS tokens, t.start < low AS repeated)
            )
        ) AS turns""",
    )


def _render_turn(turn: Column) -> Column:
    """Render a turn with the chat template."""
    text = escape(turn.text)
    role_cases = [
        when(turn.role == role, concat(lit(opening), text, lit(closing)))
        for role, (opening, closing) in MARKERS.items()
    ]
    return coalesce(
        *role_cases,
        concat(lit(ROLE), escape(turn.role), lit(SAYS), text, lit(END_ROLE)),
    )


def _loss_spans(turns: Column) -> Column:
    """Return the character spans of non-repeated assistant texts, given a window's rendered turns."""
    opening_len, closing_len = map(len, MARKERS["assistant"])

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        length = F.length(turn.text)
        span = struct(
            (acc.at + opening_len).alias("start"),
            (length - opening_len - closing_len).alias("length"),
        )
        is_target = (turn.role == "assistant") & ~turn.repeated
        spans = when(is_target, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct((acc.at + length).alias("at"), spans.alias("spans"))

    initial_state = struct(lit(len(BEGIN)), array())
    state_schema = "struct<at: int, spans: array<struct<start: int, length: int>>>"
    return aggregate(turns, initial_state.cast(state_schema), accumulate_spans).spans


def _render_windows(spans: DataFrame) -> DataFrame:
    rendered = spans.withColumn(
        "turns", transform("turns", lambda t: t.withField("text", _render_turn(t)))
    )
    return rendered.select(
        *_CONVERSATION,
        "token_offset",
        concat(lit(BEGIN), array_join("turns.text", "")).alias("text"),
        expr(
            "aggregate(turns.tokens, 1L, (total, tokens) -> total + tokens) AS n_tokens"
        ),
        expr("size(filter(turns, t -> t.repeated)) AS n_repeated"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def _build_windows_by_length(
    conversations: DataFrame,
    budget: int,
    history: int,
    count_tokens: Callable[[Column], Column],
) -> list[DataFrame]:
    """Build windows separately for single-section conversations (already co-located) and multi-section ones."""
    if budget < 8 or not 0 <= history <= budget // 4:
        raise ValueError(
            "the budget must be 8 tokens or more, and the history at most a quarter of it"
        )
    turns = _add_turn_offsets(conversations, count_tokens)
    multi_section = turns.filter("NOT in_one_section").withColumn("section", lit(None))
    return [
        _render_windows(_group_turns_into_windows(df, budget, history))
        for df in (turns.filter("in_one_section"), multi_section)
    ]


def format_windows(
    conversations: DataFrame,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Build training windows from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each window has ``conv_id``, ``token_offset`` (its sort key within the conversation), ``text``,
    ``n_tokens``, ``n_repeated`` (the number of leading turns shared with an earlier window) and
    ``loss_spans`` (zero-based ``start`` and ``length``, in code points). A marker counts as one token.

    A leading system turn is included in every window. At most ``history`` tokens of other turns are
    repeated. Text is never truncated, so a window can exceed ``budget`` if a single turn plus the
    system turn does, or if the system turn uses at least half of the budget.

    Null texts and roles are treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and then text, and duplicate rows count as
    separate turns. Other columns are ignored, and empty input produces no windows.
    """
    window_dfs = _build_windows_by_length(conversations, budget, history, count_tokens)
    single_section, multi_section = (
        windows.drop("section", "in_one_section") for windows in window_dfs
    )
    return single_section.union(multi_section)


def format_conversations(
    conversations: DataFrame,
    projection: Column,
    budget: int = 1024,
    history: int = 256,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Return one row per ``conv_id``, with each window's ``projection`` in an ordered ``windows`` array.

    This avoids the second shuffle of all texts that grouping the output of ``format_windows`` would
    require. A conversation's array must fit in one row. Edge cases are handled as in ``format_windows``.
    """
    sorted_windows = sort_array(
        collect_list(struct("token_offset", projection.alias("view")))
    )["view"]
    single_section, multi_section = (
        windows.groupBy(*_CONVERSATION)
        .agg(sorted_windows.alias("windows"))
        .select("conv_id", "windows")
        for windows in _build_windows_by_length(
            conversations, budget, history, count_tokens
        )
    )
    return single_section.union(multi_section)


def parse_turns(window_text: Column) -> Column:
    """Parse a window's text into the ``role`` and original ``text`` of each turn."""
    opening = (
        rf"{_regex_alternation(_OPENINGS)}|{re.escape(ROLE)}(.*?){re.escape(SAYS)}"
    )
    pattern = rf"(?s)(?:{opening})(.*?)(?:{_regex_alternation([*_CLOSINGS, END_ROLE])})"

    def parse_turn(rendered: Column) -> Column:
        role_cases = [
            when(rendered.startswith(marker), role)
            for role, (marker, _) in MARKERS.items()
        ]
        role = coalesce(*role_cases, unescape(regexp_extract(rendered, pattern, 1)))
        return struct(
            role.alias("role"),
            unescape(regexp_extract(rendered, pattern, 2)).alias("text"),
        )

    return transform(regexp_extract_all(window_text, lit(pattern), 0), parse_turn)


def loss_texts(window_text: Column, loss_spans: Column) -> Column:
    """Extract the original texts covered by a window's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(window_text, span.start + 1, span.length)),
    )
