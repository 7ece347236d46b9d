"""Helpers for array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    get,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def group_structs_by_key(structs: Column, key: str) -> Column:
    """Group structs into one array per key value by sorting. Each struct with a null key forms its own group."""

    def build_groups(items: Column, sorted_keys: Column) -> Column:
        def mark_group_start(entry: Column, i: Column) -> Column:
            return when(entry["key"] == get(sorted_keys, i - 1)["key"], None).otherwise(
                i
            )

        def split_groups(group_starts: Column) -> Column:
            def extract_group(start: Column, group_index: Column) -> Column:
                # Look up elements by index, because a slice would copy the whole array for every group.
                end = (
                    coalesce(get(group_starts, group_index + 1), size(sorted_keys)) - 1
                )
                return transform(
                    sequence(start, end), lambda i: items[sorted_keys[i]["index"]]
                )

            return transform(group_starts, extract_group)

        return bind_once(
            array_compact(transform(sorted_keys, mark_group_start)), split_groups
        )

    def sort_keys(items: Column) -> Column:
        return sort_array(
            transform(
                items, lambda item, i: struct(item[key].alias("key"), i.alias("index"))
            )
        )

    return bind_once(
        structs,
        lambda items: bind_once(
            sort_keys(items), lambda keys: build_groups(items, keys)
        ),
    )
