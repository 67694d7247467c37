"""JSON text handling for received logs and change rows.

Bodies arrive as text. A body counts as a JSON object when nothing else stands
before or after the object. Fields are read by name into strings, so a JSON number comes
back as its decimal text and a JSON null as a SQL null.
"""

from __future__ import annotations

from collections.abc import Sequence


def is_json_object(text: str) -> str:
    """True when the whole text is one JSON object (``{}`` and objects with repeated keys included).

    The text is read as the only element of an array: whatever follows the
    object then breaks the array's syntax or adds an element.
    """
    one = f"from_json(concat('[', {text}, ']'), 'array<map<string,string>>', map('allowSingleQuotes', 'false'))"
    return f"coalesce(size({one}) = 1 AND {one}[0] IS NOT NULL, false)"


def json_fields(text: str, names: Sequence[str]) -> str:
    """Struct of the named top-level fields of a JSON object, each a string.

    Bind the struct to a column and read its fields from there: taking
    several fields straight off this expression lets the optimizer split it
    into one parser call per field.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    return f"from_json({text}, '{ddl}')"


def stamp_json(text: str, key: str, value: str) -> str:
    """The JSON object with ``key`` set to a number and all other text left as it was written.

    Only the value of the top-level key is replaced, wherever it stands; the
    key is added at the end where the object has none. Numbers of any length
    thus keep their digits. Bodies without nested values need one pattern; for
    others the text is walked piece by piece, counting brackets. A key spelled
    with escapes is left, and readers take the added one, which comes last.
    """
    number = f"CAST({value} AS STRING)"
    quoted = r'"(?:[^"\\]|\\.)*+"'
    member = rf'"{key}"\s*:\s*'
    pattern = rf'(?s)((?<!\\){member})(?:{quoted}|[^",}}\s]++)'
    flat = f"regexp_replace({text}, r'{pattern}', concat('$1', {number}))"

    pattern = rf'(?s){quoted}(?:\s*:\s*)?|[{{}}\[\]]|[^"{{}}\[\]]++'
    pieces = f"regexp_extract_all({text}, r'{pattern}', 0)"
    here = f"(s.depth = 1 AND p RLIKE r'^{member}$')"
    depth = "(s.depth + CASE WHEN p IN ('{', '[') THEN 1 WHEN p IN ('}', ']') THEN -1 ELSE 0 END)"
    # After the key its old value is left out: a text, a bracket with all it holds, or whatever stands before the comma.
    end = r"""if(s.depth = 1 AND NOT p RLIKE r'^["{\[]', regexp_replace(p, r'^[^,]*', ''), '')"""
    step = (
        f"named_struct('depth', {depth}, 'old', if(s.old, {depth} > 1, {here}), 'found', s.found OR {here}, "
        f"'out', concat(s.out, CASE WHEN s.old THEN {end} WHEN {here} THEN concat(p, {number}) ELSE p END))"
    )
    start = "named_struct('depth', 0, 'old', false, 'found', false, 'out', '')"
    nested = f"aggregate({pieces}, {start}, (s, p) -> {step}, s -> if(s.found, s.out, NULL))"

    comma = rf"if({text} RLIKE r'^\s*\{{\s*\}}\s*$', '', ',')"
    added = rf"""concat(regexp_replace({text}, r'\s*\}}\s*$', ''), {comma}, '"{key}":', {number}, '}}')"""
    return (
        f"CASE WHEN json_object_keys({text}) IS NULL THEN CAST(NULL AS STRING) "
        rf"WHEN NOT {text} RLIKE r'(?<!\\){member}' THEN {added} "
        rf"WHEN {text} RLIKE r'^\s*\{{[^{{\[]*$' THEN {flat} "
        f"ELSE coalesce({nested}, {added}) END"
    )
