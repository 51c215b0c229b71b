r"""Rebuild conversations from an event log and render them as training text.

A chat service logs what happens, not what the conversation finally says: replies arrive as streamed
deltas, users edit earlier messages, and answers are regenerated.  ``fold_events`` replays such a log, and
``render`` writes the final messages in this template::

    ### role: text</turn>

Inside texts and roles the control strings are broken up by a backslash (and backslashes doubled), so that
``parse`` gives back exactly what was rendered.  ``loss_spans`` marks the assistant texts to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD = "### "
END = "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double backslashes and break up ``###`` and ``</turn>``."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), "#(?=##)", r"#\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`: a backslash goes, the character after it stays."""
    return F.regexp_replace(text, r"\\([\s\S])", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation from its event log.

    ``events`` has conv_id, seq (order in the log), message (place in the conversation), kind, role, text:

    * ``delta`` appends its text to the message;
    * ``edit`` replaces what the message said so far by its text;
    * ``regenerate`` drops the message and all after it; its text (often empty) begins the new one.

    Returns conv_id and ``messages``, an array of (message, role, text) in order.  A null text appends
    nothing, the last role that is not null counts, also one named before an edit, and a message without any role
    has an empty one.  Events with a null kind are deltas, and those without seq are left out.  Repeated events are
    separate events.
    """
    kind = F.coalesce("kind", F.lit("delta"))
    upto = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = Window.partitionBy("conv_id", "message")
    live = (
        events.withColumn("_cut", F.max(F.when(kind == "regenerate", F.col("seq"))).over(upto))
        .withColumn("_edit", F.max(F.when(kind == "edit", F.col("seq"))).over(own))
        .where(F.col("seq") >= F.coalesce("_cut", "seq"))
    )
    said = F.when(F.col("seq") >= F.coalesce("_edit", "seq"), F.col("text"))
    event = F.struct("seq", "role", F.coalesce(said, F.lit("")).alias("text"))
    messages = live.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("_log")).select(
        "conv_id",
        F.struct(
            "message",
            F.coalesce(F.try_element_at(F.filter(F.col("_log.role"), lambda r: r.isNotNull()), F.lit(-1)), F.lit("")).alias("role"),
            F.array_join("_log.text", "").alias("text"),
        ).alias("_message"),
    )
    return messages.groupBy("conv_id").agg(F.array_sort(F.collect_list("_message")).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (array of 0-based start and length in code points).

    A conversation without messages renders as an empty text.
    """
    role = lambda m: F.replace(escape(m["role"]), F.lit(": "), F.lit(":\\ "))
    parts = F.transform(
        "messages",
        lambda m: F.struct(
            F.concat(F.lit(HEAD), role(m), F.lit(": ")).alias("head"),
            escape(m["text"]).alias("body"),
            (m["role"] == TRAINED_ROLE).alias("learn"),
        ),
    )
    lengths = "length(p.head) + length(p.body) + {end}"
    return (
        conversations.withColumn("_parts", parts)
        .withColumn(
            "formatted", F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
        )
        .withColumn(
            "loss_spans",
            F.expr(
                f"""
                aggregate(
                  _parts,
                  named_struct('at', 0, 'spans', cast(array() AS array<struct<start: int, length: int>>)),
                  (s, p) -> named_struct(
                    'at', s.at + {lengths.format(end=len(END))},
                    'spans', if(p.learn,
                      array_append(s.spans, named_struct('start', s.at + length(p.head), 'length', length(p.body))),
                      s.spans)),
                  s -> s.spans)
                """
            ),
        )
        .drop("_parts")
    )


def parse(formatted: Column) -> Column:
    """Read the turns (role, text) back from a rendered conversation."""
    turns = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.substring(t, F.lit(len(HEAD) + 1), F.instr(t, F.lit(": ")) - len(HEAD) - 1)).alias("role"),
            unescape(F.substring(t, F.instr(t, F.lit(": ")) + 2, F.length(t))).alias("text"),
        ),
    )


def turn_events(turns: DataFrame) -> DataFrame:
    """An event log from stored turns (conv_id, turn, role, text): one whole delta per row.

    Rows of equal ``turn`` are separate messages; a null turn comes last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return turns.select(
        "conv_id",
        F.row_number().over(order).alias("seq"),
        F.row_number().over(order).alias("message"),
        F.lit("delta").alias("kind"),
        "role",
        "text",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted text.

    Per conversation: its turns and their digest, and the number of code points and digest of the text
    under the loss mask.
    """
    done = render(fold_events(turn_events(turns))).select(
        "conv_id",
        "formatted",
        parse(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"]))), ""
        ).alias("learned"),
    )
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        digest(
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
        ).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
