"""ledgerlake: a Spark job that turns dirty wallet ledgers into trustworthy tables.

Layers: raw (landed files with lineage), standardised (signs, phones, dates),
reconstructed (balances and amounts rebuilt per wallet, fees repriced), and a
gold constellation of five dimensions and two facts, each guarded by named
data-quality rules that drop rows or stop the run.
"""

__version__ = "0.1.0"
