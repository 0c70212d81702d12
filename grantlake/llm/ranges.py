"""Look up a key's range among sorted boundaries, entirely within the JVM."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when

from grantlake.functions.binding import let


def array_literal(values: Sequence[int | str], element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def find_range_index(
    key: Column, boundaries: Sequence[int | str], key_type: str
) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``key``, by binary search."""
    boundary_array = array_literal(boundaries, key_type)
    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = get(boundary_array, index + step - 1) <= value
            return when(can_advance, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return let(key, binary_search)
