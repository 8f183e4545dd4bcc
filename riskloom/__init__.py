"""riskloom: payment-fraud and credit-risk analytics as Spark jobs.

Operators are functions from DataFrames to DataFrames (``riskloom.operators``),
column expressions live in ``riskloom.functions``, readers and writers in
``riskloom.sources``, runnable jobs over a folder of tables in
``riskloom.plans`` and Structured Streaming jobs in ``riskloom.streaming``.
"""

__version__ = "0.1.0"
