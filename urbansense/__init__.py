"""Road-traffic and environmental sensor analytics on Spark.

Operators are pure DataFrame transformations (``urbansense.operators``); the
jobs in ``urbansense.plans`` read source tables from a folder, run a study and
write its tables; ``urbansense.streaming`` keeps the same results current while
new rows arrive.
"""

__version__ = "0.1.0"
