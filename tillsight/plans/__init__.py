"""Jobs: read a folder of shop tables, run one operator chain, return a DataFrame.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
tables, plus keyword parameters with the shop's defaults.
"""
