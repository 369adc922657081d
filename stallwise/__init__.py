"""Marketplace reports on Spark: discount alerts, category targets and deal rankings.

Every job is a function ``job(spark, data_dir, *, options)`` that returns a DataFrame.
``stallwise.catalog`` lists them and ``python -m stallwise`` runs them.
"""

__version__ = "0.1.0"
