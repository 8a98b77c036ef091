"""Row routing, per-item callbacks and transform chains."""

from loadwright.plans.control.flows import (
    for_each_territory,
    registered_transform_chain,
    row_routing,
)

__all__ = ["for_each_territory", "registered_transform_chain", "row_routing"]
