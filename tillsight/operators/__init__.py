"""DataFrame operators over :class:`tillsight.ShopTables`.

Each operator builds a lazy plan from built-in expressions; nothing is
collected to the driver. Aggregates run before joins to dimension tables so a
shuffle carries partial sums, not raw lines, and every ranking ends with the
id ascending so ties are resolved the same way on every run.
"""
