"""Column roles (id, target, numeric or categorical) for customer exports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from holdfast.errors import DataError

ROW_ID = "row_id"
LABEL = "churned"


@dataclass(frozen=True)
class ColumnRoles:
    """Declares the id, target and numeric columns; all other columns of an export are categorical."""

    id: str = "customer_id"
    target: str = "churn"
    numeric: tuple[str, ...] = ("tenure", "monthly_charges", "total_charges")
    # Numeric columns where a missing value means "nothing billed yet" and is filled with 0.
    zero_filled: tuple[str, ...] = ("total_charges",)
    categories: tuple[str, ...] = (
        "market",
        "contract_term",
        "access_type",
        "payment_mode",
        "support_plan",
        "e_billing",
        "senior",
        "line_count",
        "handset",
        "currency",
    )
    # Categorical columns that sort numerically, so that 2 comes before 10.
    integer_categories: tuple[str, ...] = ("senior", "line_count")

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categories

    @property
    def named(self) -> tuple[str, ...]:
        """The columns required in a training export."""
        return (self.id, *self.numeric, self.target)

    def role_of(self, column: str) -> str:
        if column == self.id:
            return "id"
        if column == self.target:
            return "target"
        return "numeric" if column in self.numeric else "category"

    def declared_type(self, column: str) -> str:
        """Return the column's type in the CSV read schema. Zero-filled columns remain strings until cleaned."""
        if column == ROW_ID:
            return "bigint"
        if column in self.integer_categories:
            return "int"
        return (
            "double"
            if column in self.numeric and column not in self.zero_filled
            else "string"
        )

    def for_columns(self, columns: Iterable[str]) -> ColumnRoles:
        """Return a copy whose categorical columns are inferred from the given export columns."""
        categorical_cols = tuple(
            column
            for column in columns
            if column != ROW_ID and column not in self.named
        )
        return replace(self, categories=categorical_cols)


CUSTOMER_ROLES = ColumnRoles()


def require_columns(columns: Sequence[str], required_cols: Iterable[str]) -> None:
    """Raise a ``DataError`` listing any required columns that are missing."""
    missing_cols = [column for column in required_cols if column not in columns]
    if missing_cols:
        raise DataError(
            f"The export lacks the required column(s): {', '.join(missing_cols)}"
        )
