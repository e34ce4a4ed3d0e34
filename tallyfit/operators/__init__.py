"""DataFrame operators. Each takes a DataFrame as its first argument, so they chain with ``DataFrame.transform``.

Null and NaN are both treated as missing, and statistics cover the whole DataFrame regardless of partitioning.
"""
