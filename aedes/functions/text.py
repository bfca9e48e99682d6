"""String helpers expressed with Spark built-ins (JVM-side, codegen friendly)."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.strip()/str.split() understand it.
WS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP)."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def first_int_text(col: Column) -> Column:
    """The first run of ASCII digits, or null when there is none."""
    return F.nullif(F.regexp_extract(col, r"([0-9]+)", 1), F.lit(""))


def first_int(col: Column) -> Column:
    """The first run of ASCII digits as an int (null if absent or out of range)."""
    return F.regexp_extract(col, r"([0-9]+)", 1).try_cast("int")


def words(col: Column) -> Column:
    """Split on runs of white space, dropping empty pieces (like str.split())."""
    return F.filter(F.split(strip_ws(col), rf"{WS}+"), lambda w: w != F.lit(""))


def strip_tags(col: Column) -> Column:
    """Drop HTML tags, decode the common entities and strip white space."""
    return strip_ws(decode_entities(F.regexp_replace(col, r"(?s)<[^>]*>", "")))


_ENTITY = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"


def _entity_char(name: Column) -> Column:
    """The character of an entity's name or number; an unknown one stays as written."""
    known = name2codepoint | {"apos": 39}
    named = F.create_map(*[x for k, v in known.items() for x in (F.lit(k), F.lit(chr(v)))])
    digits = F.regexp_replace(name, "^#[xX]?", "")
    code = F.when(name.rlike("^#[xX]"), F.conv(digits, 16, 10)).when(name.startswith("#"), digits).try_cast("int")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    number = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
    return F.coalesce(number, F.try_element_at(named, name), F.concat(F.lit("&"), name, F.lit(";")))


def decode_entities(text: Column) -> Column:
    """Decode HTML entities once, so escaped entity text stays text."""
    between = F.split(text, _ENTITY, -1)
    chars = F.transform(F.regexp_extract_all(text, F.lit(_ENTITY), 1), _entity_char)
    joined = F.array_join(F.zip_with(between, chars, lambda b, c: F.concat(b, F.coalesce(c, F.lit("")))), "")
    return F.when(F.contains(text, F.lit("&")), joined).otherwise(text)


def empty_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))
