"""Look up a job function by its name across the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["prices", "trips", "staging", "manifest", "enrollees", "landing", "graph", "models",
                "cleaning", "chained", "export", "forecast", "timelines", "summaries", "warehouse"]


def find_job(name: str):
    for module in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"meterline.plans.{module}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise KeyError(name)
