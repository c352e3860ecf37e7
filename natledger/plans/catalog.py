"""Registry of built-in jobs by name, for callers that pass string arguments, such as the CLI."""

from __future__ import annotations

import inspect
import json
from collections import abc
from dataclasses import is_dataclass
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from natledger.plans import (
    analytics,
    compliance,
    estimates,
    lines,
    loading,
    lookups,
    reports,
    upkeep,
)

JOBS = {
    name: job
    for module in (
        lines,
        loading,
        reports,
        lookups,
        compliance,
        upkeep,
        analytics,
        estimates,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_jobs() -> str:
    """Return help text listing each job with its settings and description."""
    entries = (
        f"  {name} {' '.join(f'[{key}=]' for key in _get_setting_types(job))}\n      {job.__doc__}"
        for name, job in JOBS.items()
    )
    return "\n".join(["jobs:", *entries])


def run_job(
    name: str,
    spark: SparkSession,
    data_dir: str,
    settings: abc.Iterable[str],
    now: datetime,
) -> DataFrame:
    """Run a job with ``NAME=VALUE`` settings. Lists and objects are JSON; empty means ``None``."""
    job = JOBS[name]
    setting_types = _get_setting_types(job)
    raw_settings = dict(setting.partition("=")[::2] for setting in settings)
    time_defaults = {
        name: value
        for name, value in (("now", now), ("year", now.year))
        if name in setting_types
    }
    return job(
        spark, data_dir, **time_defaults | _convert_fields(raw_settings, setting_types)
    )


def _get_setting_types(job: abc.Callable) -> dict[str, Any]:
    hints = get_type_hints(job)
    return {name: hints[name] for name in inspect.getfullargspec(job).kwonlyargs}


def _convert_fields(
    values: abc.Mapping[str, Any], field_types: dict[str, Any]
) -> dict[str, Any]:
    if unknown := values.keys() - field_types.keys():
        raise ValueError(
            f"unknown settings {sorted(unknown)}; choose from {list(field_types)}"
        )
    return {
        name: _convert_value(value, field_types[name]) for name, value in values.items()
    }


def _convert_value(value: Any, target_type: Any) -> Any:
    """Convert a setting value to its parameter's annotated type."""
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        if value in ("", None) and NoneType in type_args:
            return None
        is_string = str in type_args and not str(value).isdecimal()
        return _convert_value(value, str if is_string else type_args[0])
    if origin is abc.Sequence:
        items = json.loads(value) if value.startswith("[") else [value]
        return [_convert_value(item, type_args[0]) for item in items]
    if origin is abc.Mapping:
        return {
            key: _convert_value(item, type_args[1])
            for key, item in json.loads(value).items()
        }
    if is_dataclass(target_type):
        return target_type(**_convert_fields(value, get_type_hints(target_type)))
    return (
        target_type.fromisoformat(value)
        if target_type in (date, datetime)
        else target_type(value)
    )
