"""Chat transcripts rebuilt from an event log and rendered for training.

A log row is one event on a message: ``message`` starts it, ``delta`` adds streamed text, and ``edit`` and
``regenerate`` replace all text so far.  Folding a message's events in sequence gives its final text.

Rendered, a turn is ``### role: text</turn>`` and a line end.  A backslash in a text is doubled, and one is put
inside ``</turn>`` and before ``###``, so no text can look like markup and every text can be read back.
Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), F.lit("###"), F.lit("\\###"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages, ``conv_id, message, role, text``, of a log ``conv_id, message, seq, event, role, text``.

    Null text adds nothing.  The last role that an event names holds.  Events of one sequence number are
    taken deltas first.  A message without a starting event is made of its deltas.
    """
    event = F.struct("seq", (F.col("event") != "delta").alias("whole"), F.coalesce("text", F.lit("")).alias("text"), "role")
    events = log.groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("events"))
    last = F.array_max(F.transform("events", lambda e, i: F.when(e["whole"], i).otherwise(0)))
    roles = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r.isNotNull())
    return events.select("conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
                         F.array_join(F.transform(F.slice("events", last + 1, F.size("events")), lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss`` with messages in order.

    ``loss`` has the start (from 0) and length in code points of each assistant text in ``formatted``.
    """
    head = F.concat(F.lit("### "), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END)))
    so_far = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.sum(F.length("turn")).over(so_far) - F.length("turn") + F.length("head")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(start.cast("int").alias("start"), F.length("body").alias("length")))
    whole = turns.select("conv_id", F.struct("message", "turn", span.alias("span")).alias("x")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("x")).alias("turns"))
    return whole.select("conv_id", F.array_join("turns.turn", "").alias("formatted"),
                        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"))


def format_log(log: DataFrame) -> DataFrame:
    """An event log as rendered conversations (see :func:`fold_events` and :func:`render`)."""
    return render(fold_events(log))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role, text``."""
    parts = F.split(formatted, END)
    role = r"(?s)^### ((?:[^:\\]|\\.)*+): "

    def turn(part: Column) -> Column:
        name = F.regexp_extract(part, role, 1)
        return F.struct(unescape(name).alias("role"), unescape(F.substr(part, F.length(name) + 7)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def digests(rendered: DataFrame) -> DataFrame:
    """Checksums of rendered conversations, all read back from the rendered text and its loss spans."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    read = rendered.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
