"""Parse untyped spreadsheet cells as text, numbers and dates. Unparseable cells become null.

Each parser takes the name of a string column and builds a single SQL expression. An export has about
twenty columns, and parsing one expression is much faster than making hundreds of Column calls.

Each parser has a fast path for the common format and handles the rest in a lambda. This cleans the cell
only once and makes Spark compile one method per column. If whole-stage codegen fused an export's parsers
into one method, it would be twice the JVM's 8 KB JIT compilation limit and would run interpreted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPE = "decimal(18,4)"

# Placeholders that spreadsheet tools write for missing values.
BLANKS = ("", "nan", "None")

# Spreadsheet serial dates count days since this epoch. Numbers outside the range are not treated as dates.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, LAST_SERIAL = 1, 80000

_PADDING_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Accept only years 1678 to 2261, which excludes sentinel dates such as 9999-12-31.
_YEAR = "(2[01][0-9][0-9]|1[7-9][0-9][0-9]|16[89][0-9]|167[89]|22[0-5][0-9]|226[01])"
_TWO_DIGITS = "([0-9][0-9])"
_ISO_DATE = f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_DATE_PATTERN = rf"(?U)\A\s*+(?:{_ISO_DATE}|{_YEAR}/{_TWO_DIGITS}/{_TWO_DIGITS}|{_TWO_DIGITS}/{_TWO_DIGITS}/{_YEAR})\s*+\z"
# Year, month and day groups of the three alternatives above; groups of unmatched alternatives are empty.
_ISO_DATE_REPLACEMENT = "$1$4$9-$2$5$8-$3$6$7"
_SERIAL_PATTERN = rf"(?U)\A\s*+({_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,3}})?)\s*+\z"


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and keywords are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text(name: str) -> Column:
    """Trim Unicode whitespace and convert blanks to null, preserving case and inner whitespace."""
    cell = quote_identifier(name)
    last_byte = f"substring(binary({cell}), -1)"
    has_visible_ascii_ends = f"{cell} >= '!' AND {cell} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    trim_sql = _let(
        "t",
        f"regexp_replace({cell}, r'{_PADDING_PATTERN}', '')",
        f"if(t IN {BLANKS}, NULL, t)",
    )
    return F.expr(
        f"if({has_visible_ascii_ends} AND {cell} NOT IN {BLANKS}, {cell}, {trim_sql})"
    )


def number(name: str) -> Column:
    """Parse a decimal, ignoring surrounding whitespace and thousands separators (commas and spaces).

    Rounds to four decimal places, half away from zero. Magnitudes of 1e14 or more become null.
    """
    return F.expr(_parse_number_sql(quote_identifier(name)))


def whole_number(name: str) -> Column:
    """Parse a numeric identifier as a bigint, or return null if it has a fractional part."""
    cell = quote_identifier(name)
    fallback_sql = _let(
        "n", _parse_number_sql(cell), "if(n = bigint(n), bigint(n), NULL)"
    )
    return F.expr(
        rf"if({cell} RLIKE r'\A[0-9]{{1,14}}\z', try_cast({cell} AS bigint), {fallback_sql})"
    )


def date(name: str) -> Column:
    """Parse a serial date, yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyy/MM/dd or dd/MM/yyyy.

    Times and fractional days are dropped. No timestamp is involved, so the result is time zone independent.
    """
    cell = quote_identifier(name)
    serial_fallback_sql = _let(
        "n",
        f"try_cast(regexp_extract({cell}, r'{_SERIAL_PATTERN}', 1) AS decimal(38,28))",
        f"if(n >= {FIRST_SERIAL} AND n <= {LAST_SERIAL}, date_add(DATE '{SERIAL_EPOCH}', int(n)), NULL)",
    )
    return F.expr(rf"""
        CASE WHEN {cell} RLIKE r'\A{_ISO_DATE}\z'
                 THEN try_cast({cell} AS date)
             WHEN {cell} RLIKE r'\A[1-7][0-9]{{4}}(?:\.[0-9]*+)?\z'
                 THEN date_add(DATE '{SERIAL_EPOCH}', int(substring({cell}, 1, 5)))
             WHEN {cell} RLIKE r'{_DATE_PATTERN}'
                 THEN try_cast(regexp_replace({cell}, r'{_DATE_PATTERN}', '{_ISO_DATE_REPLACEMENT}') AS date)
             WHEN {cell} RLIKE r'{_SERIAL_PATTERN}'
                 THEN {serial_fallback_sql}
        END""")


def is_serial_date(name: str) -> Column:
    """Return whether a date cell holds a number rather than a formatted date."""
    return F.col(quote_identifier(name)).rlike(_SERIAL_PATTERN)


def to_serial_date(date_col: Column | str) -> Column:
    """Convert a date to its spreadsheet serial number."""
    return F.datediff(date_col, F.lit(SERIAL_EPOCH).cast("date"))


def _parse_number_sql(cell: str) -> str:
    """Build SQL to parse a number. Exponents of 30+ cast via double, as a decimal cast would expand every digit."""
    fallback_sql = _let(
        "t",
        f"regexp_replace({cell}, r'{_PADDING_PATTERN}|[, ]', '')",
        rf"""CASE WHEN t RLIKE r'\A{_MANTISSA}(?:[eE][+-]?0*[12]?[0-9])?\z'
                      THEN try_cast(t AS {NUMBER_TYPE})
                  WHEN t RLIKE r'\A{_MANTISSA}[eE][+-]?[0-9]++\z'
                      THEN try_cast(try_cast(t AS double) AS {NUMBER_TYPE})
             END""",
    )
    return rf"if({cell} RLIKE r'\A-?[0-9]++\.?[0-9]*+\z', try_cast({cell} AS {NUMBER_TYPE}), {fallback_sql})"


def _let(variable: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``variable`` in ``body``."""
    return f"transform(array({value}), {variable} -> {body})[0]"
