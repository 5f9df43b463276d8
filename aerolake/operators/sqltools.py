"""Read-only SQL service pieces: statement check, row cap and JSON rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cap_rows(df: DataFrame, max_rows: int = 500) -> DataFrame:
    """At most ``max_rows`` rows; nothing marks that rows were cut."""
    return df.limit(max_rows)


def rows_as_json(df: DataFrame, key_columns: list[str] | None = None,
                 json_column: str = "json") -> DataFrame:
    """Each row as a JSON object holding every column by name.

    Dates render as ``yyyy-MM-dd``, timestamps as ISO-8601 in UTC, decimals
    and doubles as JSON numbers; nulls are kept as ``null`` with their key.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.base64(c)
        fields.append(c.alias(f.name))
    js = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias(json_column)
    keys = [F.col(f"`{k}`") for k in (key_columns or [])]
    return df.select(*keys, js)


def _comment(depth: int) -> str:
    """A bracketed comment with others inside it, up to ``depth`` deep."""
    inner = "|" + _comment(depth - 1) if depth else ""
    return rf"/\*(?:[^*/]++|\*(?!/)|/(?!\*){inner})*+\*/"


# Comments, literals and quoted identifiers, found from left to right so that a
# quote inside a comment opens nothing and a dash inside a literal comments nothing.
_QUIET = (r"(?s)'(?:[^'\\]++|\\.)*+'|\"(?:[^\"\\]++|\\.)*+\"|`[^`]*+`|" + _comment(12) + r"|--[^\n]*+")
_QUERY_WORDS = ("select", "values", "table", "from")


def outside_parentheses(sql: Column) -> Column:
    """The text outside all parentheses, with ``#`` for each outermost pair, however deep they nest."""

    def step(state: Column, piece: Column) -> Column:
        opens, closes = piece.startswith("("), piece.startswith(")")
        depth = state.depth + F.when(opens, 1).when(closes, -1).otherwise(0)
        outer = F.when(closes, F.concat(F.lit("#"), F.substr(piece, F.lit(2)))).otherwise(piece)
        return F.struct(depth.alias("depth"), F.concat(state.text, F.when(depth == 0, outer).otherwise("")).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(F.split(sql, "(?=[()])"), start, step, lambda state: state.text)


def statement_kind(sql: Column) -> Column:
    """``query``, ``show``, ``describe``, ``explain`` or ``rejected`` for SQL text.

    Judged on the text alone.  Accepted: exactly one statement that is a
    SELECT (optionally in parentheses, or VALUES/TABLE/FROM-first), a WITH
    whose main statement is one, or one starting with SHOW, DESCRIBE, DESC or
    EXPLAIN.  Blank text, several statements, a FROM that leads to an INSERT
    and anything else are rejected.
    """
    s = F.regexp_replace(sql, _QUIET, " ")
    one = F.regexp_replace(F.regexp_replace(s, r"(?U)^\s+|\s+\z", ""), r"(?U)\s*;\z", "")
    start = F.lower(F.regexp_extract(one, r"^([A-Za-z]+)", 1))
    first = F.lower(F.regexp_extract(one, r"(?U)^[\s(]*([A-Za-z]+)", 1))
    folded = outside_parentheses(one)
    # After its common tables, each "name AS #", a WITH has its main statement's first word or parenthesis.
    main = F.lower(F.regexp_extract(folded, r"(?isU)#\s*(?!as\b)([A-Za-z]+|#)", 1))
    inserts = one.rlike(r"(?isU)\binsert\s+(into|overwrite)\b")
    return (
        F.when(sql.isNull() | one.contains(";"), F.lit("rejected"))
        .when(first.isin(*_QUERY_WORDS) & ~inserts, F.lit("query"))
        .when((first == "with") & main.isin(*_QUERY_WORDS, "#") & ~inserts, F.lit("query"))
        .when(start == "show", F.lit("show"))
        .when(start.isin("describe", "desc"), F.lit("describe"))
        .when(start == "explain", F.lit("explain"))
        .otherwise(F.lit("rejected"))
    )


def read_only_check(statements: DataFrame) -> DataFrame:
    """Per statement: whether the read-only tool may run it, and its kind."""
    kind = statement_kind(F.col("sql_text"))
    return statements.select("statement_id", (kind != "rejected").alias("accepted"),
                             kind.alias("kind"))
