"""Two-level product hierarchy (family, then line), derived from each row's own columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def hierarchy_columns(item_group_col: str) -> dict[str, Column]:
    """Build ``product_family`` and ``product_line``. ``item_group_col`` names the export's item group column."""
    family = F.coalesce("item_category", item_group_col, F.lit(UNKNOWN))
    return {"product_family": family, "product_line": F.coalesce("parent_name", family)}


def product_line_source(item_group_col: str) -> Column:
    """Return the name of the field the product line was derived from."""
    return (
        F.when(F.isnotnull("parent_name"), "parent_name")
        .when(F.isnotnull("item_category"), "item_category")
        .when(F.isnotnull(item_group_col), "item_group")
        .otherwise("none")
    )
