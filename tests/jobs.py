"""Find a report's job function ``<name>_job`` in the library by the report's name."""

from __future__ import annotations

import importlib

MODULES = ["opsreports.plans.sales", "opsreports.plans.warehouse", "opsreports.plans.scorecard",
           "opsreports.plans.subscribers", "opsreports.plans.tenure", "opsreports.plans.cohorts",
           "opsreports.plans.loads", "opsreports.plans.returns", "opsreports.plans.rings", "opsreports.plans.stock",
           "opsreports.plans.submissions", "opsreports.plans.funnel", "opsreports.plans.history", "opsreports.plans.risk",
           "opsreports.streaming.jobs"]


def job(name: str):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)
