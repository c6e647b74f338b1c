"""Stored parameter batches of the business queries.

A parameter table holds one row per parameter: ``batch_id, query_id, name, value``, the value
as text. Names are those of the query functions' arguments; ``type`` stands for ``part_type``,
and numbered names such as ``brand1`` to ``brand3`` for the items of a list argument.
"""

from __future__ import annotations

import inspect
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from quarry.plans.business import QUERIES

PLURALS = {"quantity": "quantities"}
RENAMED = {"type": "part_type"}


def arguments(query_id: int, values: Iterable[tuple[str, str]]) -> dict[str, object]:
    """The arguments of one business query from its (name, value) pairs."""
    known = inspect.signature(QUERIES[query_id]).parameters
    single, lists = {}, defaultdict(dict)
    for name, value in values:
        name = RENAMED.get(name, name)
        if name in known:
            single[name] = type(known[name].default)(value)
            continue
        stem, number = re.fullmatch(r"(.*?)(\d*)", name).groups()
        plural = PLURALS.get(stem, f"{stem}s")
        if plural not in known or not number:
            raise ValueError(f"query {query_id} has no parameter {name}")
        lists[plural][int(number)] = type(known[plural].default[0])(value)
    return single | {name: tuple(v for _, v in sorted(items.items())) for name, items in lists.items()}


def parameter_batches(parameters: DataFrame) -> dict[int, dict[int, dict[str, object]]]:
    """Arguments by batch and query. A parameter table is as long as its list of parameters and
    does not grow with the data, so it is read on the driver."""
    found = defaultdict(lambda: defaultdict(list))
    for r in parameters.select("batch_id", "query_id", "name", "value").distinct().collect():
        found[r.batch_id][r.query_id].append((r.name, r.value))
    return {b: {q: arguments(q, values) for q, values in sorted(queries.items())} for b, queries in sorted(found.items())}
