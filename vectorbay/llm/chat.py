r"""Chat formatting with a grammar that reads its own output back.

A turn is its text between two control strings that tell its role. A control
string is markup wherever it stands, so a text that holds one doesn't come
back from the parser whole. A backslash is then put after the first character
of each, and one more where there are some already. That changes
conflicting places only and can be undone exactly. Rendering, parsing and
escaping are expressions of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING = {"user": "[INST]", "assistant": "<s>", "system": "<<SYS>>"}
CLOSING = {"user": "[/INST]", "assistant": "</s>", "system": "<</SYS>>"}
# Any other role is written in hexadecimal: [ROLE 746F6F6C]...[/ROLE].
OPENING_PATTERN = r"\[INST\]|<s>|<<SYS>>|\[ROLE [0-9A-F]*\]"
CLOSING_PATTERN = r"\[/INST\]|</s>|<</SYS>>|\[/ROLE\]"
AFTER_FIRST = r"/?INST\]|/?s>|</?SYS>>|/ROLE\]|ROLE [0-9A-F]*\]"  # control strings without their first character


def escape(text: Column) -> Column:
    """The text with one more backslash inside every control string."""
    return F.regexp_replace(text, rf"([\[<])(\\*)({AFTER_FIRST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*)({AFTER_FIRST})", "$1$2$3")


def _opening(role: Column) -> Column:
    out = F.concat(F.lit("[ROLE "), F.hex(role.cast("binary")), F.lit("]"))
    for name, mark in OPENING.items():
        out = F.when(role == name, F.lit(mark)).otherwise(out)
    return out


def _closing(role: Column) -> Column:
    out = F.lit("[/ROLE]")
    for name, mark in CLOSING.items():
        out = F.when(role == name, F.lit(mark)).otherwise(out)
    return out


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), texts unescaped."""
    def turn(part: Column) -> Column:
        mark = F.regexp_extract(part, f"^({OPENING_PATTERN})", 1)
        role = F.decode(F.unhex(F.regexp_extract(mark, "^.ROLE ([0-9A-F]*)", 1)), "UTF-8")
        for name, opening in OPENING.items():
            role = F.when(mark == opening, F.lit(name)).otherwise(role)
        # an opening string in the middle ends the text
        text = F.split(F.substring(part, F.length(mark) + 1, F.length(part)), OPENING_PATTERN, 2)[0]
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, CLOSING_PATTERN, -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, ``loss_spans`` and ``n_turns``.

    Turns go by ``turn``; equal ones, repeated rows among them, by role and
    text, and all are kept. A null role or text counts as empty, a null
    turn comes first, and rows without a conv_id form one conversation. Each
    turn is rendered as it is and parsed again; only when that doesn't give
    the turn back is its text escaped. ``loss_spans`` (start, end) in code
    points covers the texts of assistant turns, as they stand in
    ``formatted``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    opening, closing = _opening(F.col("role")), _closing(F.col("role"))
    plain = F.concat(opening, "text", closing)
    same = parse(plain) == F.array(F.struct(F.col("role"), F.col("text")))
    rows = rows.select("conv_id", "turn", "role", "text", opening.alias("opening"), closing.alias("closing"),
                       F.when(same, F.col("text")).otherwise(escape(F.col("text"))).alias("body"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "opening", "body", "closing")))
    conversations = rows.groupBy("conv_id").agg(ordered.alias("t"))
    pieces = F.transform("t", lambda t: F.concat(t["opening"], t["body"], t["closing"]))
    start = F.aggregate(
        "t", F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda s, t: F.struct(
            (s["at"] + F.length(t["opening"]) + F.length(t["body"]) + F.length(t["closing"])).alias("at"),
            F.when(t["role"] == "assistant", F.concat(s["spans"], F.array(F.struct(
                (s["at"] + F.length(t["opening"])).alias("start"),
                (s["at"] + F.length(t["opening"]) + F.length(t["body"])).alias("end")))))
            .otherwise(s["spans"]).alias("spans")))
    return conversations.select("conv_id", F.array_join(pieces, "").alias("formatted"),
                                start["spans"].alias("loss_spans"), F.size("t").cast("bigint").alias("n_turns"))


SPANS = "array<struct<start:bigint,end:bigint>>"


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Text under the loss mask of a formatted text: every span in order, unescaped, nothing between.

    Spans are cut out of UTF-32, where a place is found without counting
    the characters before it. Each is cut with the character before it,
    as decoding would take a byte order mark at the start of a text away.
    """
    def cut(wide: Column, span: Column) -> Column:
        at, size = span["start"] * 4 - 3, (span["end"] - span["start"] + 1) * 4
        return F.substring(F.decode(F.substring(wide, at.cast("int"), size.cast("int")), "UTF-32"), 2, 2 ** 31 - 1)

    def plain(text: Column) -> Column:
        return F.when(F.contains(text, F.lit("\\")), unescape(text)).otherwise(text)

    # The array of one makes the encoded text a value that all spans share.
    return F.transform(F.array(F.encode(formatted, "UTF-32")),
                       lambda wide: F.array_join(F.transform(F.transform(loss_spans, lambda s: cut(wide, s)), plain), ""))[0]
