"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**fields: ColumnOrName) -> list[Column]:
    """Alias each expression to its keyword name."""
    return [as_column(value).alias(name) for name, value in fields.items()]


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct using the keywords as field names."""
    return F.struct(*alias_columns(**fields))


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs. The first match wins."""
    (condition, result), *remaining = cases
    expr = F.when(condition, result)
    for condition, result in remaining:
        expr = expr.when(condition, result)
    return expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    """OR the conditions as a balanced tree, which stays shallow even for hundreds of them. False if empty."""
    conditions = list(conditions)
    if (mid := len(conditions) // 2) == 0:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[:mid]) | any_of(conditions[mid:])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def collect_ordered_list(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. Use only on groups of bounded size."""
    entry = named_struct(
        **{f"position_{index}": key for index, key in enumerate(order_by)}, value=value
    )
    return F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )["value"]


def collect_ordered_map(
    key: ColumnOrName, value: ColumnOrName, order_by: ColumnOrName
) -> Column:
    """Aggregate a group into a map with string keys, sorted by ``order_by``. Use only on groups of bounded size."""
    pair = named_struct(key=as_column(key).cast("string"), value=value)
    entries = F.collect_list(named_struct(position=order_by, pair=pair))
    sorted_entries = F.array_sort(
        entries,
        lambda a, b: F.when(a.position < b.position, -1)
        .when(a.position > b.position, 1)
        .otherwise(0),
    )
    return F.map_from_entries(sorted_entries["pair"])


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it, even in a lambda."""
    return F.transform(F.array(value), func)[0]


def with_computed(frame: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter on it, but does not inline generator output.
    """
    return frame.withColumn(name, F.explode(F.array(expression)))
