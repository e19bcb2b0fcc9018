"""JSON parsing with stricter validation than ``from_json`` provides."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches the opening quote of a string that starts with "[", "I" or "-", either literal or Unicode-escaped.
_AMBIGUOUS_STRING = r'"(?=[\[I-]|\\u00(?:5[bB]|49|2[dD]))'

# Assumes valid JSON. Excluding brackets, braces, quotes and the t and f of true and false
# restricts an inner array to numbers and nulls.
_VECTOR = r'\[(?:[^\[\]{}"tf]++|"-?Infinity")*+\]'
_MATRIX = rf"^\[\s*+{_VECTOR}(?:\s*+,\s*+{_VECTOR})*+\s*+\]\z"


def extract_json_member(body: ColumnOrName, member: str) -> Column:
    """Return a struct with the JSON text of ``member``, or null unless the body is a single valid JSON object.

    The text starts with ``[`` only if the member is an array. This works around three ``from_json`` behaviours:

    * It ignores trailing content after the first value. The body is therefore parsed between two sentinels
      holding its digest, which the body itself cannot contain.
    * It skips members with syntax errors and reports them only through the corrupt-record column.
    * It returns string members unquoted, and serialises numbers that overflow a double as ``"Infinity"``.
      Strings that could be mistaken for an array or a number are therefore prefixed before parsing.
    """
    digest = F.md5(body)
    prefixed = F.regexp_replace(body, _AMBIGUOUS_STRING, '"_')
    wrapped = F.format_string(
        '{"items": [{"digest": "%1$s"}, %2$s, {"digest": "%1$s"}]}', digest, prefixed
    )
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{member}: string, digest: string>>, corrupt string",
        _STRICT,
    )

    def extract_body_if_valid(document: Column) -> Column:
        items = document["items"]
        leading = F.get(items, 0)["digest"]
        trailing = F.get(items, 2)["digest"]
        return F.when(
            document["corrupt"].isNull() & (leading == digest) & (trailing == leading),
            items[1],
        )

    # Bind the parsed value to a lambda variable via a one-element array so it is evaluated only once.
    return F.transform(F.array(parsed), extract_body_if_valid)[0]


def parse_number_matrix(json_text: Column) -> Column:
    """Parse valid JSON as ``array<array<double>>``; null unless it is an array of arrays of numbers and nulls."""
    return F.when(
        json_text.rlike(_MATRIX), F.from_json(json_text, "array<array<double>>")
    )
