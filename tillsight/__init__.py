"""Retail sales and inventory analytics on Spark DataFrames.

The package turns a shop's four tables (staff, inventory, sale headers and sale
lines) and its change feeds into KPIs, gap-filled daily series, product
rankings, searchable reports, seasonal forecasts, stock-depletion estimates,
batch table changes and continuously refreshed streaming views.

Layout:

- ``schema``: declared table schemas and shared constants.
- ``sources``: typed table loading, publishing, seeding, CSV and JSON output.
- ``functions``: column expressions (text cleaning, till-form number parsing,
  money and date formatting, seeded noise, dense id assignment).
- ``operators``: DataFrame-in, DataFrame-out operators grouped by subject.
- ``plans``: jobs that read a table folder and run one operator chain.
- ``streaming``: Structured Streaming versions of the live dashboard views.
"""

from tillsight.sources.tables import ShopTables, load_tables

__all__ = ["ShopTables", "load_tables"]
