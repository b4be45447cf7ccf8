"""ledgerlake: accounts-payable and e-invoicing data jobs on Apache Spark.

Every operator is a function from DataFrames to a DataFrame, planned by
Catalyst. ``ledgerlake.jobs`` wires them to tables stored under a root folder.
"""

__version__ = "0.1.0"
