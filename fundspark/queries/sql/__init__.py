"""Reference DuckDB SQL that the tests use to compute each query's expected result.

The statements favour clarity over performance. Each file holds one statement over views named
after the input tables. `${name}` expands to the statement in `name.sql`, which may reference the
enclosing common table expressions. `$name(x)` expands to one of the macros below.
"""

import re
from importlib import resources

_SQL_MACROS = {
    "strip": r"regexp_replace(@, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')",
    "code": r"regexp_replace(regexp_replace(@, '^ +| +$', '', 'g'), '\.0$', '')",
    "valid_code": r"nullif(regexp_extract(@, '^ *([0-9]+)(\.0)? *$', 1), '')",
    "number": (
        r"CASE WHEN regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
        " AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"
    ),
    "words": r"list_distinct(regexp_extract_all(lower(@), '[\p{L}\p{M}0-9]+'))",
    "date": "CASE WHEN regexp_full_match(@, '[0-9]{4}(-[0-9]{2}){2}') THEN try_cast(@ AS DATE) END",
}


def load_statement(name: str) -> str:
    """Load `<name>.sql` and expand its macros and included statements."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql = re.sub(
        r"\$(\w+)\(([^()]+)\)",
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]),
        sql,
    )
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
