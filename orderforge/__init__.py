"""orderforge: cleanse, normalise, check and report on purchase-order extracts with Spark.

The library turns a flat, error-prone purchase-order extract into four normalised
tables (suppliers, orders, order lines, invoices), checks their integrity and
reports on them. Every job is a plain ``DataFrame -> DataFrame`` function built
from Spark's own column functions, so Catalyst prunes, pushes down and plans it.
"""

from orderforge.schemas import DEFAULT_REF_WIDTH

__all__ = ["DEFAULT_REF_WIDTH"]
