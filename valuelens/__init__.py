"""valuelens: customer-value analytics (RFM, lifetime value, purchase and spend models) on Spark.

Runnable jobs are in :mod:`valuelens.jobs`; the DataFrame-to-DataFrame plans they compose are
in :mod:`valuelens.plans`, built from :mod:`valuelens.operators`, :mod:`valuelens.functions`,
:mod:`valuelens.models`, :mod:`valuelens.sources` and :mod:`valuelens.streaming`.
"""

__version__ = "0.1.0"
