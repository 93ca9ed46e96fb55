"""Column-level helpers: every function takes and returns ``Column`` objects,
so they stay inside Spark's generated code and never call back into Python."""

from meterline.functions.columns import *
