"""Scalar extraction from JSON text, in document order, without a fixed schema.

Party data sits at unknown depth under unknown keys, and the name resolvers
depend on document order, so a struct schema (which drops unknown keys) or a
variant (which reorders them) will not do.  Instead one regular expression
walks the JSON text and yields, for every string token, whether it is an
object key and, if so, the scalar that follows it.  All of it stays in the
JVM as plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group 1: the body of a string token (still escaped).
# Group 2: non-empty when the token is an object key (a colon follows).
# Group 3: the scalar value after the colon: a quoted string, or the text of
#          a number, true, false or null; empty when an object or array follows.
SCALAR_TOKEN = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r'(\s*+:\s*+("(?:[^"\\]++|\\.)*+"|[^\s,\[\]{}"]++)?)?'
)

# The same token as a whole.
MEMBER_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:\s*+(?:"(?:[^"\\]++|\\.)*+"|[^\s,\[\]{}"]++)?)?'


def scalar_tokens(text: Column) -> Column:
    """array<struct<k, c, v>>: every string token with its key marker and value."""
    g1 = F.regexp_extract_all(text, F.lit(SCALAR_TOKEN), 1)
    g2 = F.regexp_extract_all(text, F.lit(SCALAR_TOKEN), 2)
    g3 = F.regexp_extract_all(text, F.lit(SCALAR_TOKEN), 3)
    # arrays_zip evaluates each extraction once; indexing a sibling array
    # inside a lambda would re-run the whole extraction per element.
    return F.arrays_zip(g1.alias("k"), g2.alias("c"), g3.alias("v"))


# The text between the quotes of a JSON string.
STRING_BODY = r'"((?:[^"\\]++|\\.)*+)"'

NUMBER = r"-?[0-9][0-9.eE+-]*+"

# A whole string token, with the colon after it when it is an object key.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?'


def string_values_of(text: Column) -> Column:
    """Every string value of the JSON text (object members and array
    elements), unescaped, in document order, in one pass over the text.

    Every string token is consumed in turn, so the scan never starts inside
    a string; tokens that end with a colon are keys and are dropped.
    """
    tokens = F.regexp_extract_all(text, F.lit(STRING_TOKEN), 0)
    return unescape_tokens(F.filter(tokens, lambda t: ~t.endswith(":")))


def unescape_tokens(tokens: Column) -> Column:
    """Decode an array of JSON scalar tokens to strings in one parse.

    Strings lose their quotes and escapes, numbers and booleans keep their
    JSON text, and ``null`` becomes a null element.
    """
    return F.from_json(F.concat(F.lit("["), F.array_join(tokens, ","), F.lit("]")), "array<string>")


def member_scalars(tokens: Column) -> Column:
    """array<struct<key, value, is_string>> of the object members that hold a
    scalar, in document order, from the output of :func:`scalar_tokens`.

    Members holding objects or arrays are skipped (their contents appear as
    later members), and strings directly inside arrays have no key and are
    skipped too.
    """
    members = F.filter(tokens, lambda t: (t["c"] != F.lit("")) & (t["v"] != F.lit("")))
    keys = unescape_tokens(F.transform(members, lambda t: F.concat(F.lit('"'), t["k"], F.lit('"'))))
    values = unescape_tokens(F.transform(members, lambda t: t["v"]))
    flags = F.transform(members, lambda t: t["v"].startswith('"'))
    return F.arrays_zip(keys.alias("key"), values.alias("value"), flags.alias("is_string"))


def string_values(tokens: Column) -> Column:
    """Every string value of the JSON text (object members and array
    elements), unescaped, in document order.  Keys are not values."""
    picked = F.filter(
        F.transform(
            tokens,
            lambda t: F.when(t["c"] == F.lit(""), F.concat(F.lit('"'), t["k"], F.lit('"')))
            .when(t["v"].startswith('"'), t["v"]),
        ),
        lambda x: x.isNotNull(),
    )
    return unescape_tokens(picked)


def json_array_elements(text: Column) -> Column:
    """The elements of a JSON array as JSON text; null when ``text`` is not an array."""
    return F.from_json(text, "array<string>")


# A string token, with ``: "string"`` after it when it is an object key
# holding a string value.
STRING_MEMBER_TOKEN = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:\s*+"(?:[^"\\]++|\\.)*+")?'


def string_members_named(text: Column, keys: list[str]) -> Column:
    """The string values of the object members whose key is one of ``keys``,
    unescaped, in document order, at any depth.

    One scan of the text consumes every string token (so it never starts
    inside a string); the few tokens that are one of the wanted members are
    then decoded together in one JSON parse.
    """
    tokens = F.regexp_extract_all(text, F.lit(STRING_MEMBER_TOKEN), 0)
    wanted = "|".join(keys)
    picked = F.filter(tokens, lambda t: t.rlike(rf'^"(?:{wanted})"\s*:'))
    objects = F.from_json(F.concat(F.lit("[{"), F.array_join(picked, "},{"), F.lit("}]")),
                          "array<map<string,string>>")
    return F.when(F.size(picked) == 0, F.array().cast("array<string>")).otherwise(
        F.transform(objects, lambda o: F.map_values(o)[0]))
