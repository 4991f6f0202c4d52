"""The list-cell decoding rules written in DuckDB SQL.

Used to state, independently of Spark's JSON reader, what a query over list
cells returns: the SQL versions of the queries (``*_SQL`` constants next to
each query) build on :func:`elements_sql`.  The text is split into quoted
strings and the runs between them; single-quoted strings are rewritten as JSON
strings and bare ``None`` as ``null``.  A cell is unusable when that split does
not cover the whole text (an unterminated string), when a comma is followed by
a closing bracket, or when the result is not a JSON array or object of objects
and nulls.
"""

from __future__ import annotations

_TOKEN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+"""

_FIELD_SQL = {
    "int": "CASE WHEN json_type(_e, '$.{f}') IN ('UBIGINT', 'BIGINT') "
    "AND TRY_CAST(json_extract_string(_e, '$.{f}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
    "THEN CAST(json_extract_string(_e, '$.{f}') AS INTEGER) END",
    "str": "CASE WHEN json_type(_e, '$.{f}') = 'VARCHAR' THEN json_extract_string(_e, '$.{f}') END",
}

FIELDS = {
    "genres": {"id": "int", "name": "str"},
    "keywords": {"id": "int", "name": "str"},
    "production_countries": {"iso_3166_1": "str", "name": "str"},
    "production_companies": {"name": "str"},
}


def decoded_sql(table: str, column: str, keep: str = "*") -> str:
    """Subquery over ``table`` adding ``_arr``: the cell as a JSON array text, null when unusable."""
    tok = _TOKEN.replace("'", "''")
    return f"""(
  SELECT *, CASE
      WHEN _cell IS NULL OR NOT regexp_full_match(_cell, '(?s)\\s*[\\[{{].*[\\]}}]\\s*') THEN NULL
      WHEN length(array_to_string(_toks, '')) <> length(_cell) THEN NULL
      WHEN list_bool_or(list_transform(_toks, lambda t: t[1] NOT IN ('''', '"') AND regexp_matches(t, ',\\s*[\\]}}]'))) THEN NULL
      WHEN NOT json_valid(_json) THEN NULL
      WHEN json_type(_json) = 'OBJECT' THEN '[' || _json || ']'
      WHEN json_type(_json) <> 'ARRAY' THEN NULL
      WHEN list_bool_or(list_transform(json_extract(_json, '$[*]'), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) THEN NULL
      ELSE _json END AS _arr
  FROM (
    SELECT *, array_to_string(list_transform(_toks, lambda t: CASE
        WHEN t[1] = '''' THEN '"' || replace(replace(t[2:-2], '\\''', ''''), '"', '\\"') || '"'
        WHEN t[1] = '"' THEN t
        ELSE regexp_replace(t, '\\bNone\\b', 'null', 'g') END), '') AS _json
    FROM (SELECT {keep}, {column} AS _cell, regexp_extract_all({column}, '{tok}') AS _toks FROM {table})
  )
)"""


def elements_sql(table: str, column: str, keep: str = "*") -> str:
    """Subquery with one row per non-null element: ``keep`` columns, ``pos`` and the element's fields."""
    fields = ", ".join(f"{_FIELD_SQL[kind].format(f=name)} AS e_{name}" for name, kind in FIELDS[column].items())
    return f"""(
  SELECT * EXCLUDE (_e), {fields} FROM (
    SELECT * EXCLUDE (_cell, _toks, _json, _arr, _list),
           unnest(_list) AS _e, unnest(range(len(_list))) AS pos
    FROM (SELECT *, json_extract(_arr, '$[*]') AS _list FROM {decoded_sql(table, column, keep)} WHERE _arr IS NOT NULL)
  ) WHERE json_type(_e) = 'OBJECT'
)"""
