"""Helpers for array expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    collect_set,
    forall,
    from_json,
    lit,
    sort_array,
    transform,
)


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a per-element lambda references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def coalesce_to_empty(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())


def contains_all(items: Column, required: Column) -> Column:
    """Check whether ``items`` contains every element of ``required``."""
    return forall(required, lambda item: array_contains(items, item))


def collect_sorted_set(item: Column | str) -> Column:
    """Aggregate the distinct non-null values into an ascending array. Strings sort by code point."""
    return sort_array(collect_set(item))
