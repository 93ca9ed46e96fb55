"""Reusable table operations built from DataFrame primitives."""
