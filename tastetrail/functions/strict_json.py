"""Strict JSON parsing that stays inside the JVM."""

_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error'
)"""
_BEGIN_SENTINEL = "begin-7f3a9c51"
_END_SENTINEL = "end-7f3a9c51"


def strict_json_sql(text: str, data_type: str) -> str:
    """SQL for a text as an array or struct type; null unless it is exactly one such JSON value.

    On its own, ``from_json`` ignores whatever follows the first value, wraps a lone object in an
    array and keeps half-parsed values. Here the text becomes the first member of an object whose
    second member is a boundary marker, so the frame parses cleanly, with just these two members,
    only if the text is one complete value.

    Valid JSON also gives null if it exceeds the parser's limits on numbers and nesting, so callers
    pass what is rejected here on to :mod:`tastetrail.functions.json_text`.
    """
    framed = f"""concat('{{"frame":{{"{_BEGIN_SENTINEL}":', {text}, ',"{_END_SENTINEL}":null}}}}')"""
    parsed = f"from_json({framed}, 'frame map<string, {data_type}>, error string', {_OPTIONS})"
    intact = f"p.error IS NULL AND map_keys(p.frame) = array('{_BEGIN_SENTINEL}', '{_END_SENTINEL}')"
    # A failing parse costs far more than a good one, so text that is plainly cut is not tried.
    opener, closer = "[]" if data_type.startswith("array") else "{}"
    return rf"""(
        CASE WHEN startswith({text}, '{opener}') AND endswith({text}, '{closer}')
            OR {text} RLIKE r'(?s)^\s*+\{opener}.*\{closer}\s*+$'
        THEN get(filter(array({parsed}), p -> {intact}), 0).frame['{_BEGIN_SENTINEL}'] END
    )"""
