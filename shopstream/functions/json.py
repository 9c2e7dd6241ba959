"""Reading members of JSON text through Spark's VARIANT type.

``try_parse_json`` turns text into a VARIANT (null when the text is not
JSON); members are then read by path without a fixed schema, and their JSON
type can be checked, so "a number where text was expected" is told apart
from "missing" and from "null".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """The VARIANT of a text that is exactly one JSON value, else null.

    The parser stops after the first value, so the text is parsed as the only element of an
    array: anything behind the value breaks the array or adds an element.  A text that
    closes the array itself does not parse as a member of an object.
    """
    c = F.col(text) if isinstance(text, str) else text
    alone = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    single = F.try_variant_get(alone, "$[1]", "variant").isNull() & (~c.rlike(r"\}\s*\]") | member.isNotNull())
    return F.when(single, F.try_variant_get(alone, "$[0]", "variant"))


def with_parsed(df: DataFrame, text: str, name: str = "v") -> DataFrame:
    """Add the parsed VARIANT of column ``text`` as column ``name``.

    The value is produced by a one-element generator: the optimizer never
    pushes a later filter below a generator, so each line is parsed exactly
    once however many members and checks read from it (a plain projection
    would let a filter inline the parse into every condition).
    """
    keep = [F.col(c) for c in df.columns]
    return df.select(*keep, F.inline(F.array(F.struct(parse(text).alias(name)))))


def member_type(v: Column, name: str) -> Column:
    """JSON type of member ``name``: 'STRING', 'BIGINT', 'DECIMAL(p,s)',
    'DOUBLE', 'BOOLEAN', 'VOID' (JSON null), 'OBJECT<...>', 'ARRAY<...>';
    null when the member is missing."""
    return F.schema_of_variant(F.try_variant_get(v, _path(name), "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def member_text(v: Column, name: str) -> Column:
    """The member as text: a string's value, other scalars' JSON text; null
    when missing or JSON null."""
    return F.try_variant_get(v, _path(name), "string")


def string_member(v: Column, name: str) -> Column:
    """The member's value when it is a JSON string, else null."""
    return F.when(member_type(v, name) == "STRING", member_text(v, name))


def integer_text(v: Column, text: str, name: str) -> Column:
    """The digits of a member that is written as an integer of any length, else null.

    A VARIANT rounds integers of more than 38 digits, so those are read from the text.
    """
    kind = member_type(v, name)
    written = F.from_json(text, f"`{name}` STRING").getField(name)
    return (F.when(kind == "BIGINT", member_text(v, name))
            .when(kind.rlike(r"^(DECIMAL|DOUBLE)") & written.rlike(r"^-?[0-9]+$"), written))


def integer_member(v: Column, name: str, spark_type: str = "bigint") -> Column:
    """The member as ``spark_type`` when it is written as an integer that fits, else null."""
    return F.when(member_type(v, name) == "BIGINT", F.try_variant_get(v, _path(name), spark_type))


# Strings, signs and plain values of a JSON text; white space lies between them.
_TOKENS = r'"(?:[^"\\]++|\\.)*+"|[{}\[\],:]|[^\s{}\[\],:"]+'


def _without_member(text: str, name: str) -> Column:
    """The JSON object in column ``text`` without its member ``name``, nested ones aside.

    One pass over the tokens notes where such members begin and end (several, if the name is
    repeated).
    """
    spelled = "".join(f"({c}|\\\\u{ord(c):04x})" for c in name)
    tokens = F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0))

    def step(state: Column, token: Column) -> Column:
        depth = (state["depth"] + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int"))
        between = (token == ",") & (depth == 1)
        ends = (state["since"] >= 0) & (between | (depth == 0))
        found = F.array(F.struct(state["since"].alias("a"), (state["at"] - (depth == 0).cast("int")).alias("b")))
        begins = state["expected"] & token.rlike(f'^"{spelled}"$')
        return F.struct(
            (state["at"] + 1).alias("at"), depth.alias("depth"),
            (between | ((token == "{") & (depth == 1))).alias("expected"),
            F.when(begins, state["at"]).when(ends, F.lit(-1)).otherwise(state["since"]).alias("since"),
            F.when(ends, F.concat(state["cuts"], found)).otherwise(state["cuts"]).alias("cuts"))

    start = F.expr("struct(0 AS at, 0 AS depth, false AS expected, -1 AS since, "
                   "CAST(array() AS array<struct<a: int, b: int>>) AS cuts)")
    cuts = F.aggregate(tokens, start, step, lambda state: state["cuts"])
    kept = F.filter(tokens, lambda _, at: ~F.exists(cuts, lambda c: at.between(c["a"], c["b"])))
    return F.array_join(kept, "")


def with_number(v: Column, text: str, name: str, number: Column) -> Column:
    """The JSON object in ``text``, parsed as ``v``, on one line and with member ``name`` set.

    Every other member keeps the text it came with, however long its numbers are.
    """
    missing = member_type(v, name).isNull()
    # A line break can only stand between tokens.
    whole = F.when(missing, F.translate(text, "\r\n", "  ")).otherwise(_without_member(text, name))
    opened = F.regexp_replace(whole, r"[\s,]*\}\s*$", "")
    comma = F.when(opened.rlike(r"^\s*\{\s*$"), F.lit("")).otherwise(F.lit(","))
    return F.concat(opened, comma, F.lit(f'"{name}":'), number.cast("string"), F.lit("}"))
