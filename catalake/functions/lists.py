"""Column functions for string arrays such as tags, topics, authors and categories."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Iterable[str] = ()) -> Column:
    """Build an array literal, typed as ``array<string>`` even when empty."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def null_to_empty_array(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, string_array_literal())


def list_length(items: Column) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(items), F.lit(0))


def sorted_set(items: Column) -> Column:
    """Return the distinct non-null elements, sorted by code point."""
    return F.sort_array(F.array_distinct(F.array_compact(items)))


def remove_prefixed_elements(items: Column, prefixes: Sequence[str]) -> Column:
    """Remove nulls and elements that start with any of ``prefixes``."""
    return F.filter(items, lambda item: ~reduce(or_, map(item.startswith, prefixes)))


def extract_prefixed_values(items: Column, prefix: str) -> Column:
    """Keep the elements that start with ``prefix`` and strip the prefix, preserving order."""
    prefixed = F.filter(items, lambda item: item.startswith(prefix))
    return F.transform(prefixed, lambda item: F.substr(item, F.lit(len(prefix) + 1)))
