"""Schema definitions: required columns, declared types, column roles and star schema layout."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from riskcube.functions.sql import quoted

ColumnTypes = Mapping[str, str]


def absent_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Return the required names missing from ``columns``. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in columns}
    return [name for name in dict.fromkeys(required) if name.lower() not in available]


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str = "the input"
) -> None:
    """Raise a ``ValueError`` listing all missing required columns, if there are any."""
    missing = absent_columns(columns, required)
    if missing:
        raise ValueError(
            f"Required columns absent from {source_name}: {', '.join(missing)}"
        )


def to_ddl(types: ColumnTypes) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())


@dataclass(frozen=True)
class ColumnRoles:
    """A table's ID column, label column, numeric features (``measures``) and categorical features (``codes``)."""

    id_column: str
    label: str
    measures: tuple[str, ...]
    codes: tuple[str, ...]

    def __post_init__(self) -> None:
        names = [name.lower() for name in (self.id_column, self.label, *self.features)]
        if len(set(names)) < len(names):
            raise ValueError(f"A column has two roles: {', '.join(names)}")

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.measures, *self.codes)

    def among(self, columns: Iterable[str]) -> ColumnRoles:
        """Return a copy with only the features present in ``columns``."""
        missing = absent_columns(columns, self.features)
        measures, codes = (
            tuple(name for name in names if name not in missing)
            for names in (self.measures, self.codes)
        )
        return ColumnRoles(self.id_column, self.label, measures, codes)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row and surrogate key per distinct combination of its attributes."""

    name: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"


@dataclass(frozen=True)
class StarSchemaSpec:
    """Specification for splitting a denormalized table into a fact table and its dimensions.

    ``types`` declares the ID, attribute, measure and label column types. Surrogate keys are ``bigint``.
    """

    fact_table: str
    id_column: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[str, ...]
    label: str
    types: ColumnTypes

    def __post_init__(self) -> None:
        columns = self.flat_columns
        if len(set(columns)) < len(columns):
            raise ValueError("A column can have only one role in a star schema")
        require_columns(self.types, columns, "the declared types")

    @property
    def keys(self) -> list[str]:
        return [dimension.key for dimension in self.dimensions]

    @property
    def attributes(self) -> list[str]:
        return [name for dimension in self.dimensions for name in dimension.attributes]

    @property
    def flat_columns(self) -> list[str]:
        return [self.id_column, *self.attributes, *self.measures, self.label]

    @property
    def fact_columns(self) -> list[str]:
        return [self.id_column, *self.keys, *self.measures, self.label]

    @property
    def table_types(self) -> dict[str, ColumnTypes]:
        """The schema of each table, keyed by table name."""
        types = {**self.types, **dict.fromkeys(self.keys, "bigint")}
        columns_by_table = {
            dimension.table: [dimension.key, *dimension.attributes]
            for dimension in self.dimensions
        }
        columns_by_table[self.fact_table] = self.fact_columns
        return {
            table: {name: types[name] for name in names}
            for table, names in columns_by_table.items()
        }
