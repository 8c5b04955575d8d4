"""Registry for looking up plans and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import (
    chat,
    count_logs,
    names,
    pixel_steps,
    rasters,
    rendering,
    sheet_steps,
    sheets,
    text,
    text_steps,
)

_REPORT_MODULES = (sheets, names, text, count_logs, rendering, rasters, chat)
_STEP_MODULES = (sheet_steps, text_steps, pixel_steps)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_REPORT_MODULES, *_STEP_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "tables"]
}


def get_reference_sql(name: str) -> str | None:
    """Return the plan's reference SQL, or ``None`` if it is not defined."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
