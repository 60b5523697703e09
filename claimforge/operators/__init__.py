"""DataFrame transformations. They take no paths and write no outputs.

A parameter named ``claims`` has one row per claim, as returned by ``operators.claims.aggregate_claim_lines``.
"""
