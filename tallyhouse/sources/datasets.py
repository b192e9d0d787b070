"""The six ERP exports and the bank transfers: their names, columns and what each cell should hold."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum


class ColumnKind(Enum):
    """What a cell should hold. In an export, every cell is a string."""

    TEXT = "text"
    DATE = "date"
    NUMBER = "number"
    WHOLE_NUMBER = "whole number"


TEXT, DATE, NUMBER, WHOLE_NUMBER = ColumnKind

_ARRIVAL_TYPES = {"load_date": "date", "src_order": "bigint"}


@dataclass(frozen=True, eq=False)
class Dataset:
    """One kind of export.

    ``required`` lists the columns without which it is refused. ``arrival`` names the column that loading
    adds to say when a row came; it is no cell and never tells rows apart.
    """

    name: str
    table: str
    cells: Mapping[str, ColumnKind]
    required: tuple[str, ...] = ()
    arrival: str | None = None
    item_group: str = "item_group"

    @property
    def export(self) -> str:
        """The name of the export's file or folder, without the extension."""
        return f"raw_{self.name}"

    @property
    def arrival_type(self) -> str | None:
        """The type of the arrival column, if there is one."""
        return _ARRIVAL_TYPES.get(self.arrival)

    @property
    def schema(self) -> str:
        """The columns of a complete export under their standard names, as DDL."""
        arrival = [f"{self.arrival} {self.arrival_type}"] if self.arrival else []
        return ", ".join([f"{name} string" for name in self.cells] + arrival)

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        """The columns whose cells are of one of these kinds."""
        return [name for name, kind in self.cells.items() if kind in kinds]


_ITEM_COLUMNS = {
    "item_category": TEXT,
    "parent_code": TEXT,
    "parent_name": TEXT,
    "item_code": TEXT,
    "item_name": TEXT,
}

_LEDGER_COLUMNS = {
    "company": TEXT,
    "card_name": TEXT,
    "inv_number": TEXT,
    "inv_date": DATE,
    "inv_due_date": DATE,
    "payment_date_1": DATE,
    "payment_date_2": DATE,
    "pymnt_group": TEXT,
    "extra_days": NUMBER,
    "days_overdue": NUMBER,
    "aging_bucket": TEXT,
    "doc_total": NUMBER,
    "paid_to_date": NUMBER,
    "outstanding": NUMBER,
}

SALES = Dataset(
    name="sales",
    table="fact_sales",
    cells={
        "company": TEXT,
        "inv_date": DATE,
        "cust_name": TEXT,
        "item_group": TEXT,
        **_ITEM_COLUMNS,
        "quantity": NUMBER,
        "price_usd": NUMBER,
        "total_usd": NUMBER,
        "price_idr": NUMBER,
        "total_idr": NUMBER,
        "moving_avg_cost": NUMBER,
    },
    required=("quantity", "total_idr", "moving_avg_cost"),
    arrival="load_date",
)

PURCHASES = Dataset(
    name="purchases",
    table="fact_purchases",
    cells={
        "company": TEXT,
        "po_number": WHOLE_NUMBER,
        "doc_date": DATE,
        "expected_deliv_date": DATE,
        "actual_deliv_date": DATE,
        "card_name": TEXT,
        "itms_grp_nam": TEXT,
        **_ITEM_COLUMNS,
        "quantity": NUMBER,
        "doc_currency": TEXT,
        "doc_price": NUMBER,
        "doc_rate": NUMBER,
        "exc_rate": NUMBER,
        "price_usd": NUMBER,
    },
    required=("doc_date", "expected_deliv_date", "actual_deliv_date"),
    arrival="load_date",
    item_group="itms_grp_nam",
)

INVENTORY = Dataset(
    name="inventory",
    table="fact_inventory",
    cells={
        "company": TEXT,
        "movement_date": DATE,
        "item_group": TEXT,
        **_ITEM_COLUMNS,
        "warehouse": TEXT,
        "on_hand_qty": NUMBER,
        "map_cost": NUMBER,
        "trans_value": NUMBER,
    },
    required=("on_hand_qty", "map_cost"),
    arrival="load_date",
)

PRODUCTS = Dataset(
    name="products",
    table="dim_product",
    cells={
        "company": TEXT,
        "item_group": TEXT,
        **_ITEM_COLUMNS,
        "invntry_uom": TEXT,
        "avg_cost": NUMBER,
    },
    arrival="src_order",
)

AR = Dataset(
    name="ar",
    table="fact_ar",
    cells=_LEDGER_COLUMNS,
    required=("days_overdue", "outstanding"),
)
AP = Dataset(
    name="ap",
    table="fact_ap",
    cells=_LEDGER_COLUMNS,
    required=("days_overdue", "outstanding"),
)

# Transfers on the documents of both ledgers. They are no part of a refresh.
PAYMENTS = Dataset(
    name="payments",
    table="fact_payments",
    cells={
        "ledger": TEXT,
        "company": TEXT,
        "card_name": TEXT,
        "inv_number": TEXT,
        "inv_due_date": DATE,
        "payment_date": DATE,
        "amount": NUMBER,
    },
    required=("ledger", "amount"),
    arrival="load_date",
)

FACT_DATASETS = (SALES, PURCHASES, INVENTORY, AR, AP)
DATASETS = (*FACT_DATASETS, PRODUCTS)
