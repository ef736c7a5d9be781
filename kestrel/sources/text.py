"""Raw text scans: prose lines, delimited records, Latin-1 lookups and adjacency lists.

Every scan reads a folder of text files with ``spark.read.text`` (one row per line,
split across tasks by file block) and parses fields with built-in expressions. Numeric
fields are validated before they are cast: a malformed value fails the query with an
error naming the field, whatever the session's ANSI setting is.

Lookup files are ISO-8859-1. ``read.text`` keeps the raw bytes of a line, so the value is
cast back to binary and decoded as Latin-1; decoding as UTF-8 would corrupt accents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import WHITESPACE_CLASS, field_split, quoted_name
from kestrel.operators.relational import unique_lookup

_INTEGER = r"^[+-]?[0-9]+\z"


def _checked_integer(text: Column, what: str, cast: str = "bigint", empty_is_null: bool = False) -> Column:
    """``text`` cast to an integer type, failing the query when it is not an integer."""
    bad = F.raise_error(F.concat(F.lit(f"{what}: not an integer: '"), text, F.lit("'")))
    parsed = F.when(text.rlike(_INTEGER), text.cast(cast)).otherwise(bad.cast(cast))
    if empty_is_null:
        return F.when(text.isNull() | (text == ""), F.lit(None).cast(cast)).otherwise(parsed)
    return F.when(text.isNull(), F.lit(None).cast(cast)).otherwise(parsed)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: one row per line of the UTF-8 text files under ``path``, blank lines
    included. LF, CR LF and a lone CR all end a line."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def latin1_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)`` of ISO-8859-1 text files, decoded from the raw bytes."""
    raw = spark.read.text(path)
    return raw.select(F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"))


_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _checked_number(text: Column, what: str, cast: str) -> Column:
    """``text`` cast to a fractional type, failing the query when it is not a number; an
    empty field reads as null."""
    bad = F.raise_error(F.concat(F.lit(f"{what}: not a number: '"), text, F.lit("'")))
    parsed = F.when(text.rlike(_DECIMAL), text.cast(cast)).otherwise(bad.cast(cast))
    return F.when(text.isNull() | (text == ""), F.lit(None).cast(cast)).otherwise(parsed)


def project_typed_fields(lines: DataFrame, separator: str, fields: list[tuple[int, str, str]], line_col: str = "line") -> DataFrame:
    """Typed columns picked by position from delimited text lines.

    ``fields`` lists ``(position, name, type)``; the line is split at every match of
    ``separator``. Integer and fractional fields are validated (an empty field is null),
    text fields are kept as they are, and a line with too few fields fails the query.
    Fields not listed are never parsed."""
    parts = F.split(F.col(line_col), separator, -1)
    needed = max(pos for pos, _, _ in fields) + 1
    short = F.raise_error(F.concat(F.lit(f"record with fewer than {needed} fields: '"), F.col(line_col), F.lit("'")))
    # A filter runs whichever columns are read later, so a short line always fails.
    complete = F.when(F.size(parts) >= needed, F.lit(True)).otherwise(short.cast("boolean"))
    checked = lines.where(complete).select(parts.alias("_f"))
    cols = []
    for pos, name, kind in fields:
        raw = F.col("_f")[pos]
        if kind in ("int", "bigint", "smallint", "tinyint"):
            cols.append(_checked_integer(raw, name, kind, empty_is_null=True).alias(name))
        elif kind in ("double", "float") or kind.startswith("decimal"):
            cols.append(_checked_number(raw, name, kind).alias(name))
        else:
            cols.append(raw.cast(kind).alias(name))
    return checked.select(*cols)


def scan_comma_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``person_id,name,age,num_friends`` records by field position.

    Fields are split at every comma; an empty numeric field reads as null, extra fields
    are ignored, and a line with fewer than four fields or a non-integer number fails."""
    spec = [(0, "person_id", "bigint"), (1, "name", "string"), (2, "age", "int"), (3, "num_friends", "bigint")]
    return project_typed_fields(scan_text_lines(spark, path), ",", spec)


def scan_whitespace_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Rating records separated by runs of spaces or tabs: ``user_id``, ``item_id`` and the
    rating text (field 2, null when absent). Trailing spaces and tabs are dropped first."""
    lines = scan_text_lines(spark, path)
    fields = field_split(F.col("line"), "[ \t]+")
    parsed = lines.select(fields.alias("_f"))
    return parsed.select(
        _checked_integer(F.coalesce(F.get(F.col("_f"), 0), F.lit("")), "user_id").alias("user_id"),
        _checked_integer(F.coalesce(F.get(F.col("_f"), 1), F.lit("")), "item_id").alias("item_id"),
        F.get(F.col("_f"), 2).alias("rating"),
    )


def scan_pipe_lookup(spark: SparkSession, path: str) -> DataFrame:
    """``(id, name)`` from ISO-8859-1 ``id|name|...`` lines, names unchanged; fails when an
    id occurs twice."""
    fields = F.split(F.col("line"), r"\|", -1)
    pairs = latin1_lines(spark, path).select(
        _checked_integer(fields[0], "id").alias("id"), F.coalesce(F.get(fields, 1), F.lit("")).alias("name")
    )
    return unique_lookup(pairs, "id", ["name"], "lookup")


def scan_quoted_lookup(spark: SparkSession, path: str) -> DataFrame:
    """``(hero_id, name)`` from ISO-8859-1 ``id label`` lines: the id is the text before the
    first run of white space and the name the first quoted span of the rest; fails when an
    id occurs twice."""
    parts = F.split(F.col("line"), WHITESPACE_CLASS + "+", 2)
    pairs = latin1_lines(spark, path).select(
        _checked_integer(parts[0], "hero_id").alias("hero_id"),
        quoted_name(F.coalesce(F.get(parts, 1), F.lit(""))).alias("name"),
    )
    return unique_lookup(pairs, "hero_id", ["name"], "lookup")


# In a trimmed line of white-space separated tokens, a token that is not [+-]?[0-9]+ shows
# up as one of: a character other than a digit, a sign or white space; a sign right after
# a digit or sign; or a sign followed by white space or the end. One search over the line
# finds any of them, with no repeated group (so no deep recursion on long lines).
_NON_INTEGER_TOKEN = (
    rf"[^0-9+\-{WHITESPACE_CLASS[1:-1]}]|[0-9+\-][+\-]|[+\-](?:{WHITESPACE_CLASS}|\z)"
)


def scan_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``(hero_id, linked)`` from lines of a node id followed by its neighbour ids.

    Lines are trimmed and blank ones skipped; each remaining line is one row, so rows
    sharing a head stay separate. A non-integer token fails the query."""
    return adjacency_rows(scan_text_lines(spark, path))


def adjacency_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(hero_id, linked)`` from adjacency text lines (see :func:`scan_adjacency`)."""
    trimmed = F.regexp_replace(F.col(line_col), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")
    kept = lines.select(trimmed.alias("_t")).where(F.col("_t") != "")
    tokens = F.split(F.col("_t"), WHITESPACE_CLASS + "+", -1)
    bad = F.raise_error(F.concat(F.lit("adjacency line with a non-integer token: '"), F.col("_t"), F.lit("'")))
    checked = kept.select(
        F.when(~F.col("_t").rlike(_NON_INTEGER_TOKEN), tokens).otherwise(bad.cast("array<string>")).alias("_k")
    )
    return checked.select(F.col("_k")[0].cast("bigint").alias("hero_id"), array_tail_ids(F.col("_k")).alias("linked"))


def array_tail_ids(tokens: Column) -> Column:
    """Every token but the first, as 64-bit ids (empty when there is only a head)."""
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))).cast("array<bigint>")


def read_text_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The columns that reports need of table ``name``, from the text files ``<base_dir>/<name>.txt``.

    * ``ratings``: user, movie and score separated by white space; ``movies``: ``id|title|...``
    * ``friends``: ``id,name,age,friends``; ``purchases``: ``customer,item,amount``
    * ``weather``: ``station,date,type,value,...``; ``book_lines``: prose
    * ``hero_links``: a character's id and those listed after it; ``hero_names``: id and quoted name
    """
    path = f"{base_dir}/{name}.txt"
    if name == "ratings":
        return scan_whitespace_delimited(spark, path)
    if name == "movies":
        return scan_pipe_lookup(spark, path).select(F.col("id").alias("item_id"), F.col("name").alias("title"))
    if name == "friends":
        return scan_comma_delimited(spark, path)
    if name == "purchases":
        return project_typed_fields(scan_text_lines(spark, path), ",", [(0, "customer_id", "bigint"), (1, "item_id", "bigint"), (2, "amount", "double")])
    if name == "weather":
        return project_typed_fields(scan_text_lines(spark, path), ",", [(0, "station_id", "string"), (2, "entry_type", "string"), (3, "value", "int")])
    if name == "book_lines":
        return scan_text_lines(spark, path)
    if name == "hero_links":
        return scan_adjacency(spark, path)
    if name == "hero_names":
        parts = F.split(F.col("line"), WHITESPACE_CLASS + "+", 2)
        return latin1_lines(spark, path).select(_checked_integer(parts[0], "hero_id").alias("hero_id"), F.coalesce(F.get(parts, 1), F.lit("")).alias("label"))
    raise ValueError(f"no text layout for table {name!r}")
