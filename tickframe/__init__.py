"""tickframe: price-tick analytics on Spark DataFrames.

Reads raw tick exports, vendor minute bars and trade prints, cleans them,
computes sliding-window and trailing indicators per instrument, and evaluates
rule-based trading strategies (orders, stop-losses, balances, drawdown) as
table operations.  Every operator is a function from DataFrame to DataFrame
built from Spark's own operators, so Catalyst plans it and Spark distributes
it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
