"""tidegate: wager monitoring and sensor gating on Spark.

The library turns a table snapshot plus its change log into typed rows, keeps
exact running return-to-player ratios per player and game with block alerts,
and passes sensor readings through timed gates opened by a control stream.
Every operator is a plain ``DataFrame -> DataFrame`` function built on Spark
SQL expressions, windows and aggregates; the streaming forms use Structured
Streaming state and give the same rows as the batch forms.
"""

__all__ = ["schemas", "session"]
