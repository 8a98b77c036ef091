"""Route rows to branches based on ordered conditions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    lit,
    sort_array,
    when,
)

from loadwright.errors import require_choice
from loadwright.functions.columns import any_of
from loadwright.functions.predicates import Condition, compile_condition


class Route(NamedTuple):
    """A named condition and the branches that matching rows are routed to."""

    name: str
    condition: Condition
    branches: Sequence[str]


def branches(
    routes: Sequence[Route], mode: str = "single", default: Sequence[str] = ()
) -> Column:
    """Return the branches each row is routed to, or ``default`` if no condition matches.

    ``single`` returns the branches of the first matching route, ``all`` returns those of every matching route in
    order, and ``multiple`` is like ``all`` but deduplicated and sorted alphabetically.
    """
    require_choice("mode", mode, ("single", "multiple", "all"))
    conditions = [compile_condition(route.condition) for route in routes]
    route_branches = [
        when(condition, _names(route.branches))
        for condition, route in zip(conditions, routes)
    ]
    if mode == "single":
        return coalesce(*route_branches, _names(default))
    matched_branches = concat(
        _names(()), *(coalesce(names, _names(())) for names in route_branches)
    )
    selected_branches = (
        matched_branches
        if mode == "all"
        else sort_array(array_distinct(matched_branches))
    )
    return when(any_of(conditions), selected_branches).otherwise(_names(default))


def _names(names: Sequence[str]) -> Column:
    return lit(list(names)).cast("array<string>")
