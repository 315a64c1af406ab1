"""Reconstruct conversations from email or forum messages that quote each other, and strip the quoted text.

Quoted sentences and blocks are normalised, hashed and joined to their source message to resolve each message's
parent. The reply tree is then split into linear branches. No step holds an entire conversation in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from lanewise.llm.corpus import annotate, shuffles_freed, sanitize_text
from lanewise.operators.ranking import first_per_group
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize

MIN_PASSAGE_CHARS = 12
MESSAGES_PER_ROW = 64
UNKNOWN_ROLE = "unknown"

# A line indented by four spaces or a tab is treated as code, not as a quote.
_QUOTE_MARKS = re.compile(r"(?: {0,3}>[ \t>]*)?")
_FENCE = re.compile(r" {0,3}(`{3,}(?!.*`)|~{3,})")
# Attributions that email clients insert before a quote: a date and sender line, or a trailing sentence naming the sender.
_ATTRIBUTION_VERBS = r"(?:wrote|writes|said|schrieb|a écrit|escribió)"
_SENDER = r"(?:(?!I )[A-ZÀ-ÖØ-Þ][\w'’-]*+ |[^\s@]*+@\S++ ){1,5}"
_DATED_ATTRIBUTION = re.compile(
    rf"(?:On|Am|Le|El) (?:\S++ ){{0,2}}\d.{{0,160}}\b(?:{_ATTRIBUTION_VERBS} ?|schrieb .{{1,80}}):"
)
_ATTRIBUTION = re.compile(
    rf"(?:^(?:\S++ |(?:On \w++, )?{_SENDER})|(?<=[.!?]) {_SENDER}){_ATTRIBUTION_VERBS} ?:\Z"
)
_PASSAGE_END = re.compile(r"[.!?。]\s|\n\s*\n")
_WORD = re.compile(r"\w+")
_MESSAGE_KEY = ["scope", "message"]
_PARSED_SCHEMA = "body string, passages array<struct<level: int, digest: long, chars: int, whole: boolean>>"


def _find_fenced_lines(lines: list[str]) -> set[int]:
    """Return the indices of lines inside unquoted code fences. Unclosed fences are ignored."""
    fenced_lines = set()
    fence_start = None
    opening_fence = ""
    for index, line in enumerate(lines):
        if not (fence := _FENCE.match(line)):
            continue
        if fence_start is None:
            fence_start, opening_fence = index, fence[1]
        elif fence[1].startswith(opening_fence):
            fenced_lines.update(range(fence_start, index))
            fence_start = None
    return fenced_lines


def _strip_attribution(line: str) -> str:
    if not (trimmed := line.strip()).endswith(":"):
        return line
    if _DATED_ATTRIBUTION.fullmatch(trimmed):
        return ""
    attribution = _ATTRIBUTION.search(trimmed)
    return line.rstrip().removesuffix(attribution[0]) if attribution else line


def parse_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level (number of ``>`` markers) and content. A ``>`` in fenced or indented code is content.

    An attribution such as "Ann wrote:" before a deeper quote is stripped; the rest of its line is preserved.
    """
    raw_lines = text.replace("\r\n", "\n").split("\n")
    lines = []
    fenced_lines = (
        _find_fenced_lines(raw_lines) if "```" in text or "~~~" in text else ()
    )
    for index, line in enumerate(raw_lines):
        prefix = "" if index in fenced_lines else _QUOTE_MARKS.match(line)[0]
        lines.append((prefix.count(">"), line[len(prefix) :]))
    for (level, content), (next_level, _) in zip(lines, [*lines[1:], (0, "")]):
        cleaned = _strip_attribution(content) if next_level > level else content
        if cleaned == content or cleaned.strip():
            yield level, cleaned


def _split_passages(block: str, is_quoted: bool) -> Iterator[tuple[str, int, bool]]:
    """Yield each normalised passage of a block, its weight in characters, and whether it is the whole block.

    A sentence too short to match reliably is extended with the following sentences. Unquoted blocks also yield
    the shorter intermediate passages, since a quote may contain nothing else.
    """
    sentences = [
        " ".join(words)
        for part in _PASSAGE_END.split(block)
        if (words := _WORD.findall(part.casefold()))
    ]
    if full_text := " ".join(sentences):
        yield full_text, len(full_text), True
    for start, sentence in enumerate(sentences):
        for passage in accumulate(
            sentences[start : start + MIN_PASSAGE_CHARS], "{} {}".format
        ):
            if len(passage) >= MIN_PASSAGE_CHARS or not is_quoted:
                yield passage, len(sentence), False
            if len(passage) >= MIN_PASSAGE_CHARS:
                break


def _parse_message(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """Return the unquoted body and the hashed passages at every level. Hashes ignore case, punctuation and wrapping."""
    body_blocks, passages = [], set()
    for level, lines in groupby(parse_quote_levels(text), itemgetter(0)):
        block = "\n".join(content for _, content in lines)
        if level == 0 and block.strip():
            body_blocks.append(block.strip("\n"))
        for passage, n_chars, is_whole_block in _split_passages(block, level > 0):
            passages.add(
                (
                    level,
                    xxh3_64_intdigest(passage.encode()) - (1 << 63),
                    n_chars,
                    is_whole_block,
                )
            )
    return "\n".join(body_blocks).strip(), sorted(passages)


def _parsed(messages: DataFrame) -> DataFrame:
    """Materialize each row's ``scope``, ``message``, ``role``, ``body`` and ``passages`` without a shuffle."""
    texts = messages.select(
        "conv_id", col("turn").cast("long"), "role", sanitize_text().alias("text")
    )
    message_id = struct(
        "turn", xxhash64(isnull("role"), "role", "text").alias("content")
    )
    keyed = texts.select(
        struct("conv_id").alias("scope"), message_id.alias("message"), "role", "text"
    )
    return materialize(
        annotate(keyed, _parse_message, _PARSED_SCHEMA, col("text")).drop("text")
    ).frame


def _match_quoted_messages(parsed: DataFrame) -> DataFrame:
    """Return each message that quotes an earlier one, with its best-matching source as ``quoted``."""
    passages = parsed.select("scope", "message", inline("passages"))
    unquoted = passages.where("level = 0")
    originals = unquoted.groupBy("digest", "scope").agg(
        F.min("message").alias("original")
    )
    previous_turn_sources = (
        unquoted.where(col("chars") < MIN_PASSAGE_CHARS)
        .groupBy("digest", "scope", expr("try_add(message.turn, 1) AS turn"))
        .agg(F.min("message").alias("recent"))
    )
    is_short = col("whole") & (col("chars") < MIN_PASSAGE_CHARS)
    quotes = passages.where("level > 0").withColumn("turn", col("message.turn"))
    quotes = join_lookup(
        quotes, materialize(previous_turn_sources), ["digest", "scope", "turn"], "left"
    )
    # A block and its sentences cover the same text, so take the larger total to avoid double counting.
    matched_chars = expr("greatest(sum(if(whole, chars, 0)), sum(if(whole, 0, chars)))")
    return (
        join_lookup(quotes, materialize(originals), ["digest", "scope"])
        .withColumn("original", coalesce(when(is_short, col("recent")), "original"))
        .where("original.turn < message.turn")
        .groupBy("scope", "message", "original")
        .agg(F.min("level").alias("level"), matched_chars.alias("chars"))
        .groupBy("scope", "message")
        .agg(expr("max(struct(-level, chars, original)).original AS quoted"))
    )


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Return ``parent`` and ``by_quote`` for each distinct message, shuffling only keys and hashes."""
    message_keys = parsed.select("scope", "message").distinct()
    has_turn = isnotnull("message.turn")
    by_next_turn = message_keys.where(has_turn).groupBy(
        "scope", expr("try_add(message.turn, 1) AS turn")
    )
    turns = materialize(by_next_turn.agg(F.min("message").alias("previous")))
    with_previous = join_lookup(
        message_keys.withColumn("turn", col("message.turn")),
        turns,
        ["scope", "turn"],
        "left",
    )
    candidates = with_previous.join(
        _match_quoted_messages(parsed.where(has_turn)), _MESSAGE_KEY, "left"
    )
    return materialize(
        candidates.selectExpr(
            *_MESSAGE_KEY,
            "coalesce(quoted, previous) AS parent",
            "quoted IS NOT NULL AS by_quote",
        )
    ).frame


def _join_bodies(links: DataFrame, parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and join them to ``links``. Both steps share one shuffle of the bodies."""
    return first_per_group(parsed.drop("passages"), _MESSAGE_KEY, ["role"]).join(
        links, _MESSAGE_KEY
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Return the ``body`` and ``parent`` for each distinct ``conv_id``, ``turn``, ``role`` and ``text``.

    ``message`` and ``parent`` identify messages within their conversation (``scope``). The parent is the earlier
    message quoted at the shallowest level, with ties broken by longest quoted text, then by recency. These links
    set ``by_quote``. A short quote such as "Yes." is attributed to the previous turn if that turn also wrote it.
    A message with no matching quote falls back to the previous turn, if there is one.

    Duplicate rows are dropped, and different messages may share a turn. Null ids form one conversation, null
    text is treated as empty, and a message with a null turn is not linked. Texts are never truncated. Other
    columns are ignored, and empty input returns an empty result.
    """
    parsed = _parsed(messages)
    return _join_bodies(_resolve_parents(parsed), parsed)


def _branch_positions(links: DataFrame) -> DataFrame:
    """Compute each message's branch ``head`` and ``position``. The first reply extends a branch; others start new ones.

    Uses pointer jumping: each message points to its predecessor, and each iteration doubles the distance covered.
    """
    first_replies = (
        links.where("parent IS NOT NULL")
        .groupBy("scope", "parent")
        .agg(F.min("message").alias("message"))
    )
    state = links.select("scope", "message").join(
        first_replies, ["scope", "message"], "left"
    )
    state = state.selectExpr(
        "scope",
        "message",
        "coalesce(parent, message) AS head",
        "bigint(parent IS NOT NULL) AS position",
        "parent IS NULL AS settled",
    )
    current = materialize(state, moving=count_if(~col("settled")))
    while current.metrics["moving"]:
        ancestors = current.frame.toDF(
            "scope", "head", "next_head", "further", "next_settled"
        )
        updated = current.frame.where("NOT settled").join(ancestors, ["scope", "head"])
        updated = updated.selectExpr(
            "scope", "message", "next_head", "position + further", "next_settled"
        )
        previous = current
        current = materialize(
            current.frame.where("settled").union(updated),
            moving=count_if(~col("settled")),
        )
        previous.discard()
    return current.frame.drop("settled")


def format_chatml(messages: Column) -> Column:
    """Format an array of ``role`` and ``text`` structs as ChatML, escaping special tokens to prevent injection."""

    def format_turn(message: Column) -> Column:
        content = replace(
            concat_ws("\n", message.role, message.text), lit("<|im_"), lit("<| im_")
        )
        return concat(lit("<|im_start|>"), content, lit("<|im_end|>\n"))

    return array_join(transform(messages, format_turn), "")


def build_conversations(
    messages: DataFrame, messages_per_row: int = MESSAGES_PER_ROW
) -> DataFrame:
    """Return each reply-tree branch as ordered ``messages`` with quotes stripped, and as ChatML in ``chat``.

    Each message replies to the previous one and appears in exactly one row. A branch starts at ``first_turn``;
    ``replies_to_turn`` is its parent turn in another branch, or null. Long branches are split across rows numbered
    by ``part``. A null role becomes ``unknown``; other edge cases are handled as in :func:`link_replies`.
    """
    with shuffles_freed(messages.sparkSession):
        parsed = _parsed(messages)
        links = _resolve_parents(parsed)
        with_positions = _join_bodies(
            links.join(_branch_positions(links), _MESSAGE_KEY), parsed
        )
    message_struct = struct(
        "position",
        col("message.turn").alias("turn"),
        col("parent.turn").alias("parent_turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        col("body").alias("text"),
    )
    parts = with_positions.groupBy(
        "scope", "head", expr(f"position DIV {int(messages_per_row)} AS part")
    ).agg(
        sort_array(collect_list(message_struct)).alias("items"),
        count_if("by_quote").alias("n_linked_by_quote"),
    )
    return parts.select(
        "scope.conv_id",
        col("head.turn").alias("first_turn"),
        "part",
        col("items")[0]["parent_turn"].alias("replies_to_turn"),
        "n_linked_by_quote",
        transform(
            "items", lambda item: item.dropFields("position", "parent_turn")
        ).alias("messages"),
        format_chatml(col("items")).alias("chat"),
    )
