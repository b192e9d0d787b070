"""Parse CSV text stored in a column: one record per line, with RFC 4180 quoting.

Spark's ``from_csv`` requires one schema for all rows and silently repairs malformed quotes. Here, each
input file has its own header, and malformed lines must be reported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIRST_LINE = r"\A\x{FEFF}?+(?:[ \t]*+\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_NON_BLANK = r"[^ \t]"


def header_line(csv_text: Column) -> Column:
    """Return the first line containing more than spaces and tabs, or null if there is none."""
    line = F.regexp_extract(csv_text, _FIRST_LINE, 1)
    return F.when(line.rlike(_NON_BLANK), line)


def numbered_lines(csv_text: Column) -> Column:
    """Return non-blank lines, header included, as (line_number, line). Numbering counts blank lines too."""
    lines = F.split(F.regexp_replace(csv_text, r"\A\x{FEFF}", ""), r"\r?\n")
    numbered = F.transform(
        lines,
        lambda line, i: F.struct((i + 1).alias("line_number"), line.alias("line")),
    )
    return F.filter(numbered, lambda entry: entry["line"].rlike(_NON_BLANK))


def parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
