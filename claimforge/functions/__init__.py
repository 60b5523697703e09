"""Helpers for building query plans: SQL expressions, sort orders and column alignment.

Expressions are SQL strings for use in ``selectExpr``, ``where``, ``F.expr`` or queries over the staged views.
A SQL string needs a single JVM call, whereas a chain of ``Column`` methods needs several calls per step.
"""
