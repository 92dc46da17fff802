"""Conversations rebuilt from messages that quote each other, as in mail archives.

Quoted lines start with one ``>`` for each level. What a reply quotes at the first
level was written by the message it answers, so quoted passages are hashed and
joined to the messages that wrote them. Replies then form trees, and the quotes
are no longer needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themescope.session import cut_lineage, ship_package

_MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")
_ATTRIBUTION = re.compile(r".*\b(?:wrote|writes|schrieb|escribió|a écrit)[^\w\n]*:\s*")


def parse_quotes(text: str) -> list[tuple[int, str]]:
    """The text's passages as (quote level, passage) in order.

    A passage is a run of lines of one level without an empty line. The line that
    introduces a quote ("... wrote:") is left out.
    """
    passages: list[tuple[int, list[str]]] = []
    open_level = None
    for line in text.splitlines():
        marks = _MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        content = line[marks.end() :] if marks else line
        if not content.strip():
            open_level = None
            continue
        if level != open_level:
            passages.append((level, []))
        passages[-1][1].append(content.rstrip())
        open_level = level
    out: list[tuple[int, str]] = []
    for k, (level, lines) in enumerate(passages):
        deeper = k + 1 < len(passages) and passages[k + 1][0] > level
        if deeper and _ATTRIBUTION.fullmatch(lines[-1]):
            lines = lines[:-1]
        if lines:
            out.append((level, "\n".join(lines)))
    return out


def _key(*passages: str) -> int:
    joined = "\0".join(" ".join(p.lower().split()) for p in passages)
    return int.from_bytes(xxhash.xxh3_64_digest(joined.encode("utf-8", "surrogatepass")), "big", signed=True)


def _thread_keys(levels: dict[int, list[str]], top: int) -> list[int]:
    """Keys over the passages of level ``top``, then each with one more level below it.

    The last key also says that no level follows. A message's keys from level 0 and
    those of a full reply from level 1 are therefore the same.
    """
    if top not in levels:
        return []
    keys, key = [], 0
    for level in sorted(k for k in levels if k >= top):
        key = _key(str(key), str(level - top), *levels[level])
        keys.append(key)
    return [*keys, _key(str(key), "end")]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Own text of each message, and the keys of what it wrote and of what it quotes:
    those of the thread, from general to specific, and those of single passages."""
    for batch in batches:
        texts, written, passages, answered, quoted = [], [], [], [], []
        for value in batch.column(1).to_pylist():
            levels: dict[int, list[str]] = {}
            for level, passage in parse_quotes(value or ""):
                levels.setdefault(level, []).append(passage)
            own = levels.get(0, [])
            texts.append("\n\n".join(own))
            written.append(_thread_keys(levels, 0))
            passages.append(list({_key(p) for p in own}))
            answered.append(_thread_keys(levels, 1))
            lengths: dict[int, int] = {}
            for p in levels.get(1, []):
                lengths[_key(p)] = lengths.get(_key(p), 0) + len(p)
            quoted.append([{"key": k, "weight": n} for k, n in lengths.items()])
        keys = pa.list_(pa.int64())
        weighted = pa.list_(pa.struct([("key", pa.int64()), ("weight", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(texts, pa.string()),
                *(pa.array(k, keys) for k in (written, passages, answered)),
                pa.array(quoted, weighted),
            ],
            ["message", "text", "written", "passages", "answered", "quoted"],
        )


def _best(candidates: DataFrame) -> DataFrame:
    """The author of the largest weight for each message, the earliest of equals."""
    return (
        candidates.groupBy("message")
        .agg(F.max(F.struct("weight", (-F.col("author")).alias("earliest"))).alias("best"))
        .select("message", (-F.col("best.earliest")).alias("parent"))
    )


def _answered_in_full(parsed: DataFrame) -> DataFrame:
    """Parents of the messages that quote all of another's text, by the key that covers
    most levels of the thread."""
    authors = parsed.select("message", F.explode("written").alias("key")).groupBy("key").agg(F.min("message").alias("author"))
    wanted = parsed.select("message", F.posexplode("answered").alias("weight", "key"))
    return _best(wanted.join(authors, "key").where("author < message"))


def _answered_in_part(parsed: DataFrame, rest: DataFrame) -> DataFrame:
    """Parents of the messages of ``rest``: who wrote the longest part of their quotes.

    An author of two or more of a message's quoted passages wrote one besides the most
    frequent of them. So all authors are looked up for the others only, and for the
    most frequent one its earliest author and those already found.
    """
    quotes = cut_lineage(rest.select("message", F.explode("quoted").alias("quote")).select("message", "quote.key", "quote.weight"), "quotes")
    earliest = parsed.where("size(written) > 0").groupBy(F.col("written")[0]).agg(F.min("message").alias("message"))
    authors = parsed.join(earliest, "message", "left_semi").select(F.col("message").alias("author"), F.explode("passages").alias("key"))
    authors = cut_lineage(authors.join(quotes.select("key").distinct(), "key", "left_semi"), "authors")
    known = quotes.join(authors.groupBy("key").agg(F.count("*").alias("n"), F.min("author").alias("first")), "key")
    most = known.groupBy("message").agg(F.max(F.struct("n", "key")).alias("most")).select("message", F.col("most.key").alias("frequent"))
    known = cut_lineage(known.join(most, "message"), "known-quotes")
    columns = ["message", "author", "key", "weight"]
    others = cut_lineage(known.where("key != frequent").join(authors, "key").where("author < message").select(columns), "quote-authors")
    frequent = known.where("key = frequent")
    again = others.select("message", "author").distinct().join(frequent, "message").join(authors, ["author", "key"]).select(columns)
    alone = frequent.where("first < message").withColumnRenamed("first", "author").select(columns)
    written = others.unionByName(again.unionByName(alone).distinct())
    return _best(written.groupBy("message", "author").agg(F.sum("weight").alias("weight")))


def reply_conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """Every message with its place in a conversation, and its text without quotes.

    Returns ``id_column, conversation_id, parent_id, position, text``. Ids grow with
    time. A reply's parent is the earlier message that wrote most of what it quotes at
    the first level. A message quoted in full goes first, and of several with equal text
    the one whose own quotes agree over most levels; then the earliest counts.
    ``conversation_id`` is the first message reached through parents and ``position``
    the number of messages before this one on the way, so sorting by position gives
    replies after what they answer. A message that quotes nothing known, or has a null
    or empty text, starts a conversation of its own at position 0.
    """
    spark = messages.sparkSession
    ship_package(spark)
    keys = "written array<long>, passages array<long>, answered array<long>, quoted array<struct<key: long, weight: long>>"
    parsed = cut_lineage(
        messages.select(F.col(id_column).cast("long").alias("message"), F.col(text_column).alias("text")).mapInArrow(
            _parse, f"message long, text string, {keys}"
        ),
        "messages",
    )
    full = cut_lineage(_answered_in_full(parsed), "full-answers")
    rest = parsed.where("size(quoted) > 0").join(full, "message", "left_anti")
    parents = cut_lineage(full.unionByName(_answered_in_part(parsed, rest)), "parents")

    # Each turn doubles how far up every message has looked.
    above = parents.select("message", F.col("parent").alias("root"), F.lit(1).alias("position"))
    while True:
        higher = above.select(F.col("message").alias("root"), F.col("root").alias("next"), F.col("position").alias("more"))
        joined = cut_lineage(above.join(higher, "root", "left"), "roots")
        above = joined.select(
            "message", F.coalesce("next", "root").alias("root"), (F.col("position") + F.coalesce("more", F.lit(0))).alias("position")
        )
        if joined.where("next is not null").isEmpty():
            break
    return (
        parsed.select("message", "text")
        .join(parents, "message", "left")
        .join(above, "message", "left")
        .select(
            F.col("message").alias(id_column),
            F.coalesce("root", "message").alias("conversation_id"),
            F.col("parent").alias("parent_id"),
            F.coalesce("position", F.lit(0)).alias("position"),
            "text",
        )
    )
