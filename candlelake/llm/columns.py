"""Column expressions shared by the operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)


def document_key() -> Column:
    """Build a non-null key that identifies and orders documents, even when `doc_id` is null or duplicated."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def long_array(values: Sequence[int]) -> Column:
    """Create a constant `array<long>`, sent to the JVM as one JSON string instead of one literal per value."""
    return from_json(lit(f"[{','.join(map(str, values))}]"), "array<long>")


def count_up_to(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of `sorted_values` (ascending) that are at most `value`, using binary search."""
    sorted_array = long_array(sorted_values)
    steps = lit(
        [1 << power for power in range(len(sorted_values).bit_length(), -1, -1)]
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return when(
                get(sorted_array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance)

    return let(value, binary_search)
