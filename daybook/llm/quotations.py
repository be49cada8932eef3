"""Reconstruct conversation threads from quoted text, using only built-in Spark functions.

A line's quote level is its number of leading ``>`` markers. A *passage* is a line, or a paragraph
of lines at the same level. It is identified by the hash of its lowercased words, so line wrapping
and spacing do not matter. Its *original* is the conversation's first message that contains it
unquoted. A message replies to the original of its least nested quote; ties go to the longest.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Identical
rows are deduplicated. Distinct messages with the same turn are all kept, in an arbitrary but
deterministic order, and do not reply to each other. Messages with a null ``conv_id`` form one
conversation, a null turn sorts last, a null text is treated as empty, and a null role stays null.
Empty input yields empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import bind, indices, join_slice
from daybook.llm.corpus import encode_null_key, decode_null_key
from daybook.operators.joins import look_up, union_by_name
from daybook.sources.folders import Scratch, stage, stage_compressed

# Match a quote prefix, a whole quoted line, and an attribution like "Kim wrote:" before a quote.
QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
QUOTED_LINE_PATTERN = r"(?dm)^[ \t]*>.*\n?"
ATTRIBUTION_PATTERN = r"(?dm)^.*\bwrote:[ \t]*\n(?=\s*>)"

UNKNOWN_ROLE = "unknown"

_KEY_COLUMNS = ["conversation", "message"]


def build_threaded_conversations(
    messages: DataFrame, part_messages: int = 256
) -> DataFrame:
    """Return conversations in reply order with quotes removed, as ``messages`` and chat ``text``.

    To bound row size, a new ``part`` (numbered from 0) starts after every ``part_messages``
    messages. Texts are shuffled once, directly to their part; only multi-part conversations need
    an extra join to look up each text's part.
    """
    if part_messages < 1:
        raise ValueError(f"a part needs at least one message, not {part_messages}")
    bodies = _extract_bodies(messages)
    positions = _compute_thread_positions(messages).withColumn(
        "part", F.floor(F.col("position") / part_messages)
    )
    multi_part_ids = stage(
        positions.where(F.col("position") == part_messages).select("conversation")
    )
    single_part = bodies.join(multi_part_ids, "conversation", "left_anti").withColumn(
        "part", F.lit(0)
    )
    multi_part = bodies.join(multi_part_ids, "conversation", "left_semi").join(
        positions, _KEY_COLUMNS
    )

    body = F.struct("message", "role", "text").alias("body")
    thread_info = F.struct("message", "position", "reply_to", "depth").alias("place")
    union_inputs = [(single_part, body), (multi_part, body), (positions, thread_info)]
    # Sorting by message aligns a part's distinct bodies with their positions.
    entries = F.zip_with(
        F.sort_array(F.collect_set("body")),
        F.sort_array(F.collect_list("place")),
        _build_message_struct,
    )
    return (
        union_by_name(
            df.select("conversation", "part", column) for df, column in union_inputs
        )
        .groupBy(decode_null_key(F.col("conversation")).alias("conv_id"), "part")
        .agg(F.sort_array(entries).alias("messages"))
        .withColumn("text", F.array_join(F.transform("messages", _render_message), ""))
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Return messages with quotes removed, adding ``reply_to`` (a turn), ``depth``, ``position``.

    A message with no parent starts a thread at depth 0. Positions are numbered from 0 within
    each conversation, ordered by thread, then depth, then turn.
    """
    entry = _build_message_struct(
        F.struct("message", "role", "text"), F.struct("position", "reply_to", "depth")
    )
    return (
        _extract_bodies(messages)
        .dropDuplicates(_KEY_COLUMNS)
        .join(_compute_thread_positions(messages), _KEY_COLUMNS)
        .select(
            decode_null_key(F.col("conversation")).alias("conv_id"),
            entry.alias("entry"),
        )
        .select("conv_id", "entry.*")
    )


def _extract_bodies(messages: DataFrame) -> DataFrame:
    """Return each row's keys, ``role`` and ``text``, with quoted lines removed."""
    unquoted = F.btrim(F.regexp_replace("text", QUOTED_LINE_PATTERN, ""), F.lit("\n"))
    return _normalise_messages(messages).withColumn("text", unquoted)


def _compute_thread_positions(messages: DataFrame) -> DataFrame:
    """Compute each distinct message's ``position``, ``reply_to`` and ``depth`` from hashes only."""
    passages = _extract_passages(F.col("text")).alias("passages")
    with Scratch(messages.sparkSession) as scratch:
        parsed = scratch.stage(
            _normalise_messages(messages).select(*_KEY_COLUMNS, passages)
        )
        threaded = (
            parsed.select(*_KEY_COLUMNS)
            .distinct()
            .join(
                _resolve_thread_roots(_find_reply_parents(parsed), scratch),
                _KEY_COLUMNS,
                "left",
            )
            .withColumns(
                {"root": F.coalesce("root", "message"), "depth": F.zeroifnull("depth")}
            )
        )
        return stage_compressed(_with_positions(threaded, scratch).drop("root"))


def _build_message_struct(body: Column, place: Column) -> Column:
    return F.struct(
        place["position"].alias("position"),
        decode_null_key(body["message"]["turn"]).alias("turn"),
        body["role"].alias("role"),
        body["text"].alias("text"),
        place["reply_to"].alias("reply_to"),
        place["depth"].alias("depth"),
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Assign non-null keys, normalise line endings and strip attribution lines."""
    text = F.coalesce("text", F.lit(""))
    variant = F.xxhash64(F.isnull("role"), "role", text).alias("variant")
    return messages.select(
        encode_null_key(F.col("conv_id")).alias("conversation"),
        F.struct(encode_null_key(F.col("turn")).alias("turn"), variant).alias(
            "message"
        ),
        "role",
        F.regexp_replace(
            F.regexp_replace(text, r"\r\n?", "\n"), ATTRIBUTION_PATTERN, ""
        ).alias("text"),
    )


def _extract_passages(text: Column) -> Column:
    """Return an array with the ``level``, ``size`` and ``digest`` of every line and paragraph."""

    def get_quote_level(line: Column) -> Column:
        """Return the quote level, or -1 for a blank or marker-only line, which ends a paragraph."""
        prefix = F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0)
        return F.when(prefix == line, -1).otherwise(F.regexp_count(prefix, F.lit(">")))

    def normalise_line(line: Column) -> Column:
        content = F.lower(F.regexp_replace(line, QUOTE_PREFIX_PATTERN, ""))
        return F.trim(F.regexp_replace(content, r"(?U)\s+", " "))

    def parse_lines(lines: Column) -> Column:
        return bind(
            F.transform(lines, get_quote_level),
            lambda levels: bind(
                F.transform(lines, normalise_line),
                lambda cleaned: _hash_passages(levels, cleaned),
            ),
        )

    return bind(F.split(text, "\n"), parse_lines)


def _hash_passages(levels: Column, lines: Column) -> Column:
    def hash_passage(start: Column, stop: Column) -> Column:
        return bind(
            join_slice(lines, start, stop),
            lambda text: F.struct(
                levels[start].alias("level"),
                F.octet_length(text).alias("size"),
                F.xxhash64(text).alias("digest"),
            ),
        )

    def hash_paragraphs(bounds: Column) -> Column:
        multiline = F.filter(
            indices(F.size(bounds) - 1), lambda i: bounds[i + 1] > bounds[i] + 1
        )
        return F.transform(multiline, lambda i: hash_passage(bounds[i], bounds[i + 1]))

    level_changes = F.filter(
        indices(F.size(levels) + 1),
        lambda i: ~F.get(levels, i).eqNullSafe(F.get(levels, i - 1)),
    )
    single_lines = F.transform(indices(F.size(lines)), lambda i: hash_passage(i, i + 1))
    passages = F.concat(single_lines, bind(level_changes, hash_paragraphs))
    return F.filter(
        passages, lambda passage: (passage["level"] >= 0) & (passage["size"] > 0)
    )


def _find_reply_parents(parsed: DataFrame) -> DataFrame:
    """Return the ``parent`` of each message that quotes an earlier turn."""
    passages = parsed.select(*_KEY_COLUMNS, F.inline("passages"))
    originals = (
        passages.where(F.col("level") == 0)
        .groupBy("conversation", "digest")
        .agg(F.min("message").alias("original"))
    )
    quotes = passages.where(F.col("level") > 0)
    best_match = F.max(F.struct(-F.col("level"), "size", "original"))
    return (
        look_up(quotes, originals, "conversation", "digest", how="inner")
        .where(F.col("original.turn") < F.col("message.turn"))
        .groupBy(*_KEY_COLUMNS)
        .agg(best_match["original"].alias("parent"))
    )


def _resolve_thread_roots(replies: DataFrame, scratch: Scratch) -> DataFrame:
    """Find each reply's ``root`` and ``depth`` by pointer jumping.

    Each iteration doubles the maximum depth searched. A reply with a smaller depth has reached
    its root and is not staged again.
    """
    ancestors = scratch.stage(
        replies.select(
            *_KEY_COLUMNS,
            F.col("parent.turn").alias("reply_to"),
            F.col("parent").alias("root"),
            F.lit(1).cast("bigint").alias("depth"),
        )
    )
    resolved, max_depth = [], 1
    while not (unresolved := ancestors.where(F.col("depth") == max_depth)).isEmpty():
        ancestor_lookup = union_by_name([*resolved, ancestors]).select(
            "conversation",
            F.col("message").alias("root"),
            F.struct("root", "depth").alias("above"),
        )
        resolved.append(ancestors.where(F.col("depth") < max_depth))
        ancestors = scratch.stage(
            unresolved.join(ancestor_lookup, ["conversation", "root"], "left").select(
                *_KEY_COLUMNS,
                "reply_to",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.zeroifnull("above.depth")).alias("depth"),
            )
        )
        max_depth *= 2
    return union_by_name([*resolved, ancestors])


def _with_positions(messages: DataFrame, scratch: Scratch) -> DataFrame:
    """Number each conversation's messages, range-partitioning long conversations across tasks."""
    sort_keys = ["root", "depth", "message"]
    group_keys = ["conversation", "range"]
    partitioned = messages.repartitionByRange("conversation", *sort_keys)
    staged = scratch.stage(partitioned.withColumn("range", F.spark_partition_id()))
    running_count = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("range")
    )
    offsets = (
        staged.groupBy(group_keys)
        .count()
        .withColumn("offset", running_count - F.col("count") - 1)
    )
    return (
        staged.withColumn(
            "number",
            F.row_number().over(Window.partitionBy(group_keys).orderBy(sort_keys)),
        )
        .join(offsets, group_keys)
        .select(
            *messages.columns, (F.col("offset") + F.col("number")).alias("position")
        )
    )


def _render_message(message: Column) -> Column:
    role = F.coalesce(message["role"], F.lit(UNKNOWN_ROLE))
    return F.concat(
        F.lit("<|"), role, F.lit("|>\n"), message["text"], F.lit("<|end|>\n")
    )
