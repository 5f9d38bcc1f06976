"""Order analytics and data quality on Spark.

Cleans raw marketplace landings (orders, customers, order lines, payments,
products, sellers), finds orphaned records, payment mismatches and rule
violations, builds order and line fact tables with customer and product
marts, and writes a quality report per run.
"""

__version__ = "0.1.0"
