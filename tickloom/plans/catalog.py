"""Registry of all plans, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    audits,
    dashboards,
    feed,
    learning,
    live,
    market,
    prices,
    processing,
    tables,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        processing,
        feed,
        tables,
        dashboards,
        audits,
        live,
        prices,
        market,
        learning,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
