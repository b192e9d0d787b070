"""DuckDB reference queries that the tests compare against the Spark results.

Each statement is a ``.sql`` file next to its Spark query and reads views named after the exports. A
``-- uses: a, b`` line declares its dependencies on other statements. The ``read_text``, ``read_number`` and
``read_date`` macros expand to the expressions below. No code is shared with the Spark implementation.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}

_SPACE = r"[\t-\r\x{85}\pZ]"
_TRIMMED = f"regexp_replace(CELL, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_WITHOUT_THOUSANDS_SEPARATORS = f"translate({_TRIMMED}, ', ', '')"
_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_DATE_PATTERN = r"'\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}'"
_PARSED_TEXT_DATE = f"try_strptime({_TRIMMED}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%Y/%m/%d'])::DATE"

_CELL_PARSERS = {
    "text": f"CASE WHEN {_TRIMMED} NOT IN ('', 'nan', 'None') THEN {_TRIMMED} END",
    "number": f"""CASE WHEN regexp_full_match({_WITHOUT_THOUSANDS_SEPARATORS}, {_NUMBER_PATTERN})
        THEN TRY_CAST({_WITHOUT_THOUSANDS_SEPARATORS} AS DECIMAL(18, 4))::DECIMAL(19, 4) END""",
    "date": f"""CASE
        WHEN regexp_full_match({_TRIMMED}, {_NUMBER_PATTERN}) AND TRY_CAST({_TRIMMED} AS DOUBLE) BETWEEN 1 AND 80000
        THEN DATE '1899-12-30' + TRY_CAST(floor(TRY_CAST({_TRIMMED} AS DOUBLE)) AS INTEGER)
        WHEN regexp_full_match({_TRIMMED}, {_DATE_PATTERN}) AND year({_PARSED_TEXT_DATE}) BETWEEN 1678 AND 2261
        THEN {_PARSED_TEXT_DATE} END""",
}


def has_statement(name: str) -> bool:
    """Return whether the named statement exists. Model-based and approximate queries have none."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a self-contained query for the named statement, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return re.sub(
        r"read_(text|number|date)\((\w+)\)",
        lambda match: _CELL_PARSERS[match[1]].replace("CELL", match[2]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by its own name."""
    direct_deps = (
        " ".join(re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE))
        .replace(",", " ")
        .split()
    )
    return list(
        dict.fromkeys(
            [cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)]
            + [name]
        )
    )
