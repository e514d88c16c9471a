"""Every job of the package by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tamperscope.plans import (
    archive_kpis, archive_reports, investigations, kpi_history, messages, observability, publishing, releases,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Job name -> function of (spark, folder of tables)."""
    out: dict[str, Job] = {}
    for module in (archive_kpis, archive_reports, investigations, kpi_history, messages, observability,
                   publishing, releases, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = fn.__code__
            params = list(code.co_varnames[:code.co_argcount])
            required = code.co_argcount - len(fn.__defaults__ or ())
            if params[:2] == ["spark", "folder"] and required == 2:
                out[name.removesuffix("_job")] = fn
    return out
