"""Decoding of list cells.

Export list cells hold the text of a list of objects, written either as JSON or
in the Python literal style of the catalogue tool (single-quoted strings,
``None`` for null).  Decoding is one native expression per cell, so it stays
inside whole-stage code generation:

1. ``None`` tokens outside quoted strings are rewritten to ``null``.
2. The text must start with ``[`` or ``{`` and end with ``]`` or ``}``.
3. ``from_json`` parses it with single quotes allowed; text after the list makes it unusable.  A bare object becomes a
   one-element list, a field of the wrong type becomes null (text fields are
   read as ``variant`` so that a number in a name is caught), and any text that
   is not a complete list (truncated, unquoted keys, trailing comma, plain
   words, empty text) becomes null: the cell is *unusable*.

``decode_raw`` keeps null elements so that positions match the written list;
``decode_list`` drops them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import LIST_TYPES

# Matches, from the end of the previous match, any run of unquoted characters
# and whole quoted strings followed by a bare None token; quoted text is
# consumed whole, so a None inside a name is never touched.
# Possessive repeats keep the matcher's stack flat, whatever the length of the cell.
_NONE_OUTSIDE_QUOTES = (
    r"""\G((?:[^'"N]|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|N(?!one\b)|(?<=\w)N)*+)None\b"""
)
_LOOKS_LIKE_LIST = r"(?s)\A\s*[\[{].*[\]}]\s*\z"
_BARE_OBJECT = r"\A\s*\{"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse_type(list_type: T.ArrayType) -> T.ArrayType:
    """The list type with text fields read as ``variant``, so their JSON type stays visible."""
    fields = [
        T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
        for f in list_type.elementType.fields
    ]
    return T.ArrayType(T.StructType(fields))


def _parsed(text: Column, list_type: T.ArrayType) -> Column:
    """The elements of a list cell as written, null for an unusable cell; each cell is parsed once."""
    fixed = F.when(text.contains("None"), F.regexp_replace(text, _NONE_OUTSIDE_QUOTES, "$1null")).otherwise(text)
    # The cell is read as the only element of a list within an object that ends with a mark, so that text after it shows.
    bare = text.rlike(_BARE_OBJECT)
    whole = F.concat(F.when(bare, '{"v": [[').otherwise('{"v": ['), fixed, F.when(bare, ']], "end": 1}').otherwise('], "end": 1}'))
    schema = T.StructType([T.StructField("v", T.ArrayType(_parse_type(list_type))), T.StructField("end", T.IntegerType())])
    read = F.from_json(F.when(text.rlike(_LOOKS_LIKE_LIST), whole), schema, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})

    def alone(r: Column) -> Column:
        cell = F.get(r["v"], F.lit(0))
        return F.when((r["end"] == 1) & (F.size(r["v"]) == 1) & (~bare | (F.size(cell) == 1)), cell)

    # A name in a lambda stands for a value; the expression itself would be evaluated at every use.
    return F.get(F.transform(F.array(read), alone), F.lit(0))


def decode_raw(c: str | Column, kind: str) -> Column:
    """Decoded list of ``kind`` (a key of ``LIST_TYPES``), null elements kept.

    Null for an unusable cell.  A text field holding a JSON number, boolean,
    list or object is null, like a number field holding text.
    """
    list_type = LIST_TYPES[kind]

    def typed(e: Column) -> Column:
        values = []
        for f in list_type.elementType.fields:
            v = e[f.name]
            if isinstance(f.dataType, T.StringType):
                v = F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
            values.append(v.alias(f.name))
        return F.when(e.isNotNull(), F.struct(*values))

    return F.transform(_parsed(_col(c), list_type), typed)


def decode_list(c: str | Column, kind: str | None = None) -> Column:
    """Decoded non-null elements of a list cell; ``[]`` for an empty list, null if unusable."""
    name = c if isinstance(c, str) else None
    raw = decode_raw(c, kind or name)
    return F.filter(raw, lambda e: e.isNotNull())


def is_unusable(c: str | Column, kind: str | None = None) -> Column:
    """True for a non-null cell that does not decode to a list."""
    name = c if isinstance(c, str) else None
    return _col(c).isNotNull() & _parsed(_col(c), LIST_TYPES[kind or name]).isNull()


def distinct_names(elements: str | Column) -> Column:
    """Distinct non-null ``name`` fields of a decoded list (set semantics)."""
    names = F.transform(_col(elements), lambda e: e["name"])
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull()))
