"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plyflow.plans import (
    analysis,
    archives,
    audits,
    fitted,
    ingest,
    live,
    records,
    report,
    statistics,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        ingest,
        statistics,
        archives,
        records,
        report,
        audits,
        analysis,
        live,
        fitted,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
