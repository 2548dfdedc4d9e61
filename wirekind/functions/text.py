"""String expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirekind.functions.sql import literal, quoted

# Unicode whitespace. A plain \s misses the no-break space, and trim() also misses the tab.
WHITE_SPACE = r"\p{IsWhite_Space}"
OUTER_WHITE_SPACE = rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"

# Characters that JSON must escape, mapped to their shortest escape sequences. The backslash must be replaced first.
_JSON_ESCAPES = {
    char: json.dumps(char)[1:-1] for char in ("\\", '"', *map(chr, range(32)))
}


def normalize_names(column: str) -> Column:
    """Lowercase each name in an array and strip its leading and trailing whitespace."""
    return F.expr(
        f"transform({quoted(column)}, n -> lower(regexp_replace(n, r'{OUTER_WHITE_SPACE}', '')))"
    )


def tags_as_json(column: str) -> Column:
    """Serialize a ``(tag_name, tag_value)`` array as ``{"a": "x", "b": "y"}``, in array order. Null becomes ``{}``."""
    member = f"concat({_json_string_sql('tag.tag_name')}, ': ', {_json_string_sql('tag.tag_value')})"
    return F.expr(
        f"concat('{{', concat_ws(', ', transform({quoted(column)}, tag -> {member})), '}}')"
    )


def _json_string_sql(expression: str) -> str:
    replacements = ", ".join(
        f"array(chr({ord(char)}), {literal(escape)})"
        for char, escape in _JSON_ESCAPES.items()
    )
    escaped = f"aggregate(array({replacements}), {expression}, (done, pair) -> replace(done, pair[0], pair[1]))"
    return f"""coalesce(concat('"', {escaped}, '"'), 'null')"""
