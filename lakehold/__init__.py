"""lakehold: a layered sales warehouse built on Spark.

Delimited CRM and ERP extracts are loaded into typed bronze tables by full
refresh, cleansed into a silver layer, integrated into a gold star schema of
customers, products and sales, and reported on. Every step is a DataFrame
transformation that Catalyst plans; only the loaders and the warehouse build
write tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
