"""Optimizer and codegen barriers for expensive expressions. Both return the input value unchanged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def computed_once(value: Column) -> Column:
    """Wrap an expensive expression so downstream filters don't re-evaluate it. Use at most once per select.

    Predicate pushdown moves a filter below the projections it depends on and inlines their
    expressions at every reference. The filter cannot be pushed below a generator.
    """
    return explode(array(value))


def compiled_apart(value: Column) -> Column:
    """Wrap ``value`` so that its projection is excluded from whole-stage codegen.

    Whole-stage codegen emits one Java method, and methods over 8000 bytes are not JIT-compiled, so they
    run several times slower. A projection containing a lambda is generated as many small methods instead.
    """
    return transform(array(value), lambda x: x)[0]
