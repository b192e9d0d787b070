"""Normalize source headers such as ``PriceUSD`` or `` Inv Date `` to stable snake_case names."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Concatenated or misspelled ERP headers, mapped to their canonical names.
CORRECTIONS = {
    "avgcost": "avg_cost",
    "mapcost": "map_cost",
    "oustanding": "outstanding",
    "ponumber": "po_number",
}

# A word is uppercase letters followed by lowercase letters and digits; either part may be missing.
_WORD = "[A-Z]+[a-z0-9]*|[a-z0-9]+"


def normalize_header(header: str) -> str:
    """Return the canonical snake_case name for a column header."""
    name = "_".join(re.findall(_WORD, header)).lower()
    return CORRECTIONS.get(name, name)


def header_aliases(name: str) -> list[str]:
    """Return the known source headers for a canonical column name, in lowercase."""
    misspellings = [
        header for header, canonical in CORRECTIONS.items() if canonical == name
    ]
    return list(
        dict.fromkeys(
            [name, name.replace("_", ""), name.replace("_", " "), *misspellings]
        )
    )


def standard_name_of(header: Column) -> Column:
    """Apply the ``normalize_header`` rules to a column of headers read from input files."""
    words = F.regexp_extract_all(header, F.lit(_WORD), 0)
    name = F.translate(F.array_join(words, "_"), ascii_uppercase, ascii_lowercase)
    corrections = F.map_from_arrays(
        F.lit(list(CORRECTIONS)), F.lit(list(CORRECTIONS.values()))
    )
    return F.coalesce(F.try_element_at(corrections, name), name)
