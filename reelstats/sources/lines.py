"""Parsers for raw delivered lines (one table row per line of a CSV file).

All parsing is regular-expression and array work inside Spark expressions, so it
runs in the JVM over whole partitions. Anchors use ``\\z`` (true end of text):
Java's ``$`` also matches before a trailing carriage return.

Field syntax (headerless CSV, comma separated): a field that starts with a
double quote runs to the next quote not followed by another quote, which must be
followed by a comma or the end of the line; inside, a doubled quote stands for
one quote. Any other field runs to the next comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUOTED = r'"(?:[^"]++|"")*+"'
UNQUOTED = r'(?:[^,"][^,]*+)?'
FIELD = f"(?:{QUOTED}|{UNQUOTED})"
WELL_FORMED = f"^{FIELD}(?:,{FIELD})*+\\z"
INTEGER = r"^-?[0-9]+\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"


def well_formed(line: Column) -> Column:
    """Whether the quoting of a CSV line is well formed."""
    return F.coalesce(line.rlike(WELL_FORMED), F.lit(False))


def csv_fields(line: Column) -> Column:
    """The fields of a well-formed CSV line as an array of strings, quotes removed.

    A comma is put in front of the line so that every field, empty ones too, is
    matched together with the comma before it.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


#: Text from a quote to its closing quote or the end of the line, and whatever follows before the next comma.
LENIENT_QUOTED = r'"((?:[^"]++|"")*+)(?:"([^,]*+))?'


def lenient_fields(line: Column) -> Column:
    """The fields of any CSV line, however it is quoted; an empty line has none.

    One trailing carriage return is dropped. Text after a closing quote is kept behind the quoted
    text, and a quote that is never closed runs to the end of the line.
    """
    body = F.regexp_replace(line, r"\r\z", "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(f",({LENIENT_QUOTED}|{UNQUOTED})"), 1)
    fields = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, LENIENT_QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, LENIENT_QUOTED, 2),
            ),
        ).otherwise(f),
    )
    return F.when(body == "", F.array().cast("array<string>")).otherwise(fields)


#: Seconds since 1970 of the first and last moment of the years 1 to 9999.
SECONDS = (-62_135_596_800, 253_402_300_799)


def long_or_null(text: Column, pattern: str = INTEGER) -> Column:
    """The text as a 64-bit integer when it matches ``pattern`` and fits, else null."""
    return F.when(text.rlike(pattern), text.try_cast("long"))


def double_or_null(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def _trim_blank(text: Column, chars: str) -> Column:
    return F.regexp_replace(text, f"^[{chars}]+|[{chars}]+\\z", "")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ratings CSV lines ``user_id,movie_id,rating[,epoch_seconds]``.

    Adds ``valid`` and the typed columns ``user_id``, ``movie_id``, ``rating`` and
    ``rated_at`` to each line row. One trailing carriage return is dropped, fields
    are split honouring quotes and trimmed of spaces and tabs. A line is valid
    with at least three fields (past the fourth ignored), integer ids within 64
    bits, a decimal rating, and an empty, absent or integer fourth field (seconds
    since 1970-01-01 UTC, within the years 1 to 9999). Header lines, blank lines, NaN and fractional seconds
    are invalid. The rating range is not checked.
    """
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.transform(csv_fields(body), lambda f: _trim_blank(f, " \t"))
    n = F.size("__f")
    f = [F.get(F.col("__f"), i) for i in range(4)]
    secs_text = F.coalesce(f[3], F.lit(""))
    secs = long_or_null(secs_text)
    secs = F.when(secs.between(*SECONDS), secs)
    parsed = (
        lines.withColumn("__ok", well_formed(body))
        .withColumn("__f", F.when(F.col("__ok"), fields))
        .withColumn("user_id", long_or_null(f[0]))
        .withColumn("movie_id", long_or_null(f[1]))
        .withColumn("rating", double_or_null(f[2]))
        .withColumn("rated_at", F.when(secs_text != "", F.timestamp_seconds(secs)))
    )
    valid = (
        F.col("__ok")
        & (n >= 3)
        & F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & ((secs_text == "") | secs.isNotNull())
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("__ok", "__f")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse catalogue CSV lines with the eight ``movies`` fields in order.

    Adds ``valid`` and the typed catalogue columns. Valid: well-formed quoting, at
    least eight fields (later ones ignored), a non-empty integer id within 64
    bits, empty or integer cost and revenue, and an empty or decimal popularity.
    Unquoted fields keep their white space; an empty field, quoted or not, is null.
    """
    fields = csv_fields(F.col("line"))
    g = [F.nullif(F.get(F.col("__f"), i), F.lit("")) for i in range(8)]
    parsed = (
        lines.withColumn("__ok", well_formed(F.col("line")))
        .withColumn("__f", F.when(F.col("__ok"), fields))
        .withColumn("movie_id", long_or_null(g[0]))
        .withColumn("title", g[1])
        .withColumn("summary", g[2])
        .withColumn("released", g[3])
        .withColumn("extra", g[4])
        .withColumn("cost", long_or_null(g[5]))
        .withColumn("revenue", long_or_null(g[6]))
        .withColumn("popularity", double_or_null(g[7]))
    )
    valid = (
        F.col("__ok")
        & (F.size("__f") >= 8)
        & F.col("movie_id").isNotNull()
        & (g[5].isNull() | F.col("cost").isNotNull())
        & (g[6].isNull() | F.col("revenue").isNotNull())
        & (g[7].isNull() | F.col("popularity").isNotNull())
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("__ok", "__f")


def split_rating_lines(lines: DataFrame) -> DataFrame:
    """Plain comma splitting of ratings lines, without quote handling.

    Every line is kept. ``n_fields`` is the number of comma-separated pieces (an
    empty line has one). A piece is read as a number only if, after removing
    surrounding ASCII white space, it is an optional sign and digits (ids, within
    64 bits) or such digits with an optional point and digits (rating); anything
    else, quoted pieces and NaN included, gives null.
    """
    pieces = F.split(F.col("line"), ",", -1)
    ws = " \\t\\n\\r\\f\\x0B"

    def piece(i: int) -> Column:
        return _trim_blank(F.get(pieces, i), ws)

    return lines.select(
        "drop_file",
        "line_no",
        long_or_null(piece(0), SIGNED_INTEGER).alias("user_id"),
        long_or_null(piece(1), SIGNED_INTEGER).alias("movie_id"),
        double_or_null(piece(2)).alias("rating"),
        F.size(pieces).cast("int").alias("n_fields"),
    )


def read_delimited(spark, path: str, schema, sep: str = ",") -> DataFrame:
    """Read text lines split at ``sep`` (no quoting) into the fields of ``schema``.

    Field ``i`` of the schema takes piece ``i`` of the line; a missing piece or
    one that does not convert to the field's type becomes null. Extra pieces are
    ignored. The separator is taken literally.
    """
    import re

    pieces = F.split(F.col("value"), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        piece = F.get(pieces, i)
        value = piece if field.dataType.simpleString() == "string" else piece.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return spark.read.text(path).select(*cols)
