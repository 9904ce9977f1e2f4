"""Conversation threading based on quoted text, using only DataFrame functions.

Mail archives and forums often lack reply headers, but a reply identifies its parent by quoting it with ``>`` markers.
Each sentence is normalised and hashed at its quote level, so a quote still matches after trimming, rewrapping or case
changes. Quoted sentences are joined to their source messages, parent links are resolved to thread roots, and messages
are returned with their position in the reply order and their quotes removed.

As in Markdown, a line is not a quote if it is inside a fenced code block or its first marker is backslash-escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.columns import let, text_or_empty
from tillsight.sources.scratch import materialize, temporary_table

# Verbs that identify an attribution line, such as "On Monday, Sam wrote:".
ATTRIBUTION_VERBS = ("wrote", "writes", "schrieb", "écrit", "escribió")
TURNS_PER_PART = 256


def escape_quote_markers(
    text: Column, in_code: bool = True, in_prose: bool = True
) -> Column:
    """Backslash-escape leading quote markers inside fenced code blocks, outside them, or both."""

    def escape_segments(segments: Column) -> Column:
        def escape_segment(segment: Column, i: Column) -> Column:
            should_escape = F.when(
                (i % 2 == 1) & (i < F.size(segments) - 1), in_code
            ).otherwise(in_prose)
            return F.when(
                should_escape,
                F.regexp_replace(segment, r"(?md)^([ \t]*+)(?=\\*+>)", r"$1\\"),
            ).otherwise(segment)

        return F.substr(
            F.array_join(F.transform(segments, escape_segment), "\n```"), F.lit(2)
        )

    return let(
        F.split(F.concat(F.lit("\n"), F.regexp_replace(text, r"\r\n?", "\n")), "\n```"),
        escape_segments,
    )


def parse_quoted_lines(text: Column) -> Column:
    """Parse text into one ``(level, words)`` struct per line, removing quote markers and attribution lines."""
    escaped_text = F.when(
        text.contains("```") | text.contains("\r"),
        escape_quote_markers(text, in_prose=False),
    ).otherwise(text)
    normalised_text = F.regexp_replace(
        escaped_text, r"(?md)(?:^|\G)[ \t]*+>[ \t]*+", ">"
    )
    attribution_pattern = rf"(?md)^(>*+)(?=.*:[ \t]*+\n(?:>*+\n)?\1>)(?=.*(?:{'|'.join(ATTRIBUTION_VERBS)})).*+\n"

    def parse_line(line: Column) -> Column:
        content = F.ltrim(line, F.lit(">"))
        return F.struct(
            (F.octet_length(line) - F.octet_length(content)).alias("level"),
            content.alias("words"),
        )

    return F.transform(
        F.split(F.regexp_replace(normalised_text, attribution_pattern, ""), "\n"),
        parse_line,
    )


def _text_at_level(lines: Column, level: Column) -> Column:
    """Return the text at one quote level, with lines at other levels left blank."""
    level_lines = F.transform(
        lines, lambda line: F.when(line["level"] == level, line["words"]).otherwise("")
    )
    return F.array_join(level_lines, "\n")


def _hash_passages(lines: Column, scope: Column) -> Column:
    """Return each sentence's quote ``level``, ``passage`` hash and ``weight`` (its length in characters).

    Only letters and digits are hashed. A level with neither, such as a single emoji, is hashed as one passage.
    """

    def hash_level(level: Column) -> Column:
        def build_passage(content: Column) -> Column:
            passage_hash = F.xxhash64(scope, content)
            return F.struct(
                level.alias("level"),
                passage_hash.alias("passage"),
                F.length(content).alias("weight"),
            )

        sentences = F.split(
            F.lower(_text_at_level(lines, level)), r"[.!?]\s|[。！？]|\n[ \t]*+\n"
        )
        normalised = F.transform(
            sentences,
            lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", ""),
        )
        symbol_fallback = F.array(
            F.regexp_replace(_text_at_level(lines, level), r"[\s\\]+", "")
        )
        passage_texts = let(
            normalised,
            lambda texts: F.when(F.array_max(texts) != "", texts).otherwise(
                symbol_fallback
            ),
        )
        return F.transform(
            F.array_remove(F.array_distinct(passage_texts), ""), build_passage
        )

    return F.flatten(F.transform(F.array_distinct(lines["level"]), hash_level))


def _parse_messages(messages: DataFrame, scope: Column) -> DataFrame:
    """Parse each message into its unquoted text and passages, and assign it a unique ``row`` id.

    Duplicate rows share the same ``identity``, which sorts chronologically.
    """
    digest = F.xxhash64(
        F.to_json(F.struct(scope.alias("scope"), "sent", "message_id", "role")), "text"
    )
    lines_df = messages.select(
        F.struct("sent", "message_id", digest.alias("digest")).alias("identity"),
        "role",
        scope.alias("scope"),
        parse_quoted_lines(text_or_empty()).alias("lines"),
    )
    unescaped_text = F.regexp_replace(
        _text_at_level(F.col("lines"), F.lit(0)), r"(?md)^([ \t]*+)\\(?=\\*+>)", "$1"
    )
    unquoted_text = F.btrim(
        F.regexp_replace(unescaped_text, r"\n{3,}", "\n\n"), F.lit("\n")
    )
    passages = _hash_passages(F.col("lines"), F.col("scope"))
    parsed_df = lines_df.select(
        "identity", "role", unquoted_text.alias("text"), passages.alias("passages")
    )
    return materialize(parsed_df.withColumn("row", F.monotonically_increasing_id()))


def _build_timeline(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate messages to one ``row`` each and assign a chronologically increasing surrogate key, ``message``.

    Linking shuffles these keys, however wide the ids and timestamps are, and never shuffles message text.
    """
    deduplicated_df = (
        parsed_df.groupBy("identity").agg(F.min("row").alias("row")).orderBy("identity")
    )
    message_key = F.monotonically_increasing_id().alias("message")
    return materialize(
        deduplicated_df.select(
            message_key, "row", "identity.message_id", "identity.digest"
        )
    )


def _find_quote_origins(partitioned_df: DataFrame) -> DataFrame:
    """Match each quoted passage to its ``origin``, the latest earlier message that contains it unquoted.

    Passages are heavily skewed: a greeting may be written and quoted in a third of all messages. To avoid a self-join,
    original and quoted occurrences arrive sorted together and range-partitioned. A quote takes the last preceding
    original in its partition, or else the last one from earlier partitions, looked up in a table with one row per
    shuffle partition.
    """
    is_original = F.col("level") == 0
    last_originals_df = partitioned_df.groupBy("range").agg(
        F.max(F.when(is_original, F.struct("passage", "message"))).alias("last")
    )
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = last_originals_df.select(
        "range", F.max("last").over(preceding_ranges).alias("carried")
    )
    carryover_origin = F.when(
        F.col("carried.passage") == F.col("passage"), F.col("carried.message")
    )
    occurrences_df = partitioned_df.join(F.broadcast(carryover_df), "range").withColumn(
        "carried", carryover_origin
    )

    passage_window = Window.partitionBy("range", "passage").orderBy(
        "message", F.desc("level")
    )
    local_origin = F.max(F.when(is_original, F.col("message"))).over(
        passage_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    origins_df = occurrences_df.select(
        "message",
        "level",
        "weight",
        F.coalesce(local_origin, "carried").alias("origin"),
    )
    return origins_df.filter(~is_original & F.col("origin").isNotNull())


def _find_parents(parsed_df: DataFrame, timeline_df: DataFrame) -> DataFrame:
    """Find each reply's ``parent``, the matching ``quote_level``, and whether it ``continues`` that conversation."""
    occurrences_df = (
        parsed_df.join(timeline_df, "row")
        .select("message", F.inline("passages"))
        .orderBy("passage", "message")
    )
    best_match = F.max(F.struct((-F.col("level")).alias("height"), "weight", "origin"))
    with temporary_table(
        parsed_df.sparkSession,
        occurrences_df.withColumn("range", F.spark_partition_id()),
    ) as partitioned_df:
        weights_df = (
            _find_quote_origins(partitioned_df)
            .groupBy("message", "level", "origin")
            .agg(F.sum("weight").alias("weight"))
        )
        links_df = materialize(
            weights_df.groupBy("message").agg(
                best_match["origin"].alias("parent"),
                (-best_match["height"]).alias("quote_level"),
            )
        )
    first_replies_df = (
        links_df.filter(F.col("quote_level") == 1)
        .groupBy("parent")
        .agg(F.min("message").alias("message"))
    )
    parents_df = links_df.join(
        timeline_df.select("message", "message_id").toDF("parent", "parent_id"),
        "parent",
    )
    return parents_df.join(
        first_replies_df.select("message", F.lit(True).alias("continues")),
        "message",
        "left",
    )


def _resolve_threads(linked_df: DataFrame) -> DataFrame:
    """Add each message's thread, depth, conversation and turn by pointer doubling, in O(log depth) iterations.

    Each row summarises the path from its message up to, but excluding, ``ancestor``, and each iteration appends the
    ancestor's path. A parent always precedes its reply, so there are no cycles. Resolved paths are not rewritten.
    """
    starts_conversation = F.col("continues").isNull()
    is_resolved = F.col("ancestor").isNull()
    paths_df = linked_df.select(
        *("message", "row", "parent_id", "quote_level"),
        F.col("parent").alias("ancestor"),
        F.col("digest").alias("thread_id"),
        F.col("parent").isNotNull().cast("long").alias("depth"),
        F.when(starts_conversation, F.col("digest")).alias("conversation_id"),
        (~starts_conversation).cast("long").alias("turn"),
    )
    path_updates = {
        "ancestor": F.col("above.ancestor"),
        "thread_id": F.col("above.thread_id"),
        "depth": F.col("depth") + F.col("above.depth"),
        "conversation_id": F.coalesce("conversation_id", "above.conversation_id"),
        "turn": F.col("turn")
        + F.when(F.col("conversation_id").isNull(), F.col("above.turn")).otherwise(0),
    }
    paths_df = updated_df = materialize(paths_df)
    while not (unresolved_df := updated_df.filter(~is_resolved)).isEmpty():
        ancestors_df = paths_df.select(
            F.col("message").alias("ancestor"), F.struct(*path_updates).alias("above")
        )
        updated_df = materialize(
            unresolved_df.join(ancestors_df, "ancestor")
            .withColumns(path_updates)
            .drop("above")
        )
        paths_df = paths_df.filter(is_resolved).unionByName(updated_df)
    return paths_df


def link_quotations(messages: DataFrame, scope: Column | None = None) -> DataFrame:
    """Thread rows of ``message_id``, ``sent`` (any type that sorts by time), ``role`` and ``text`` by their quotes.

    Returns one row per message with ``thread_id``, ``depth``, ``conversation_id``, ``turn``, ``message_id``,
    ``parent_id``, ``quote_level``, ``role`` and the ``text`` without quotes. The parent is the message that contributed
    the most text to the shallowest matched quote level, with ties going to the later message. If the directly quoted
    message is missing, a nested quote can therefore still identify the thread. If ``scope`` is given, such as a
    mailing list, quotes are only matched within the same scope.

    A conversation is a chain in which each turn replies to the previous one. A message's first direct reply continues
    its conversation, and any other reply starts a new one in the same thread. Both ids are hashes of the first message
    in the thread or conversation.

    A message with no matched quote starts a new thread. Null text is treated as empty, and there is no limit on text
    length or quote depth. Ties on ``sent`` are broken by id, with nulls first in both. Exact duplicate rows are
    deduplicated, but rows that only share an id remain separate messages. Extra columns are ignored, and empty input
    returns no rows.
    """
    parsed_df = _parse_messages(messages, F.lit("") if scope is None else scope)
    timeline_df = _build_timeline(parsed_df)
    paths_df = _resolve_threads(
        timeline_df.join(_find_parents(parsed_df, timeline_df), "message", "left")
    )
    return parsed_df.join(paths_df, "row").select(
        *("thread_id", "depth", "conversation_id", "turn"),
        *("identity.message_id", "parent_id", "quote_level", "role", "text"),
    )


def format_chats(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format the output of ``link_quotations`` as ChatML conversations.

    Returns ``thread_id``, ``conversation_id``, ``part``, ``message_ids`` and ``chat``. ``chat`` lists turns in reply
    order, with ``unknown`` for a null role. Long conversations are split into parts to bound the turns per row without
    dropping any. In roles and text, the pipes of special tokens such as ``<|im_end|>`` are backslash-escaped, so that a
    message cannot end its own turn or inject another.
    """
    role_name = F.translate(
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")), "\r\n", "  "
    )
    role, text = (
        F.regexp_replace(value, r"<\|(\w++)\|>", r"<\\|$1\\|>")
        for value in (role_name, F.col("text"))
    )
    rendered_turn = F.concat(
        F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", rendered_turn.alias("rendered")))
    )
    grouped = turns_df.groupBy(
        "thread_id",
        "conversation_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
    )
    return grouped.agg(
        sorted_turns["message_id"].alias("message_ids"),
        F.array_join(sorted_turns["rendered"], "").alias("chat"),
    )
