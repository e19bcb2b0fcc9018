"""Parse a line of CSV text into fields.

``from_csv`` requires the schema up front and tolerates malformed quoting. Each delivered file has its own header,
and lines with malformed quoting must be quarantined, so lines are parsed with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.names import ColumnOrName, col

# Strings that export tools write for missing values (the pandas default NA values).
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def parse_csv_line(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields. Return null if the line is null or violates RFC 4180 quoting."""
    line = col(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), F.transform(raw_fields, _unquote)
    )


def unless_missing(field: ColumnOrName) -> Column:
    """Replace missing-value markers with null."""
    field = col(field)
    return F.when(~field.isin(*MISSING_MARKERS), field)


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
