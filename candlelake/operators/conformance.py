"""Schema enforcement for records and schema evolution checks for table loads."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType


class SchemaChange(StrEnum):
    """The result of comparing an incoming schema with the target table's schema."""

    CREATED = "created"
    UNCHANGED = "appended"
    COLUMNS_ADDED = "columns_added"
    TYPE_CHANGED = "refused_type_change"
    COLUMN_MISSING = "refused_missing_column"

    @property
    def allowed(self) -> bool:
        """Whether the load may be written."""
        return self not in (SchemaChange.TYPE_CHANGED, SchemaChange.COLUMN_MISSING)


def conform_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `schema`, adding `missing_fields` and `accepted`.

    Missing columns and values that cannot be cast become null. `missing_fields` is a comma-separated list of the
    required fields that are null after casting; a record is accepted if there are none.
    """

    def build_cast_expr(field: StructField) -> str:
        value = field.name if field.name in records.columns else "null"
        return f"try_cast({value} AS {field.dataType.simpleString()}) AS {field.name}"

    null_checks = "".join(
        f", if({f.name} IS NULL, '{f.name}', null)" for f in schema if not f.nullable
    )
    return (
        records.selectExpr(*map(build_cast_expr, schema))
        .withColumn("missing_fields", expr(f"concat_ws(','{null_checks})"))
        .withColumn("accepted", col("missing_fields") == "")
    )


def check_schema_evolution(
    existing: StructType | None, incoming: StructType, may_drop_columns: bool
) -> SchemaChange:
    """Classify a schema change. New columns are allowed, drops need `may_drop_columns`, type changes are rejected."""
    if existing is None:
        return SchemaChange.CREATED
    old_types, new_types = (
        {f.name: f.dataType.simpleString() for f in schema}
        for schema in (existing, incoming)
    )
    if any(
        old_types[name] != new_types[name]
        for name in old_types.keys() & new_types.keys()
    ):
        return SchemaChange.TYPE_CHANGED
    if old_types.keys() - new_types.keys() and not may_drop_columns:
        return SchemaChange.COLUMN_MISSING
    return (
        SchemaChange.COLUMNS_ADDED
        if new_types.keys() - old_types.keys()
        else SchemaChange.UNCHANGED
    )
