"""ledgerlake: Spark jobs for quarterly company financial-statement filings.

The library turns the raw tab-separated filing tables of each quarterly drop
(submissions, numeric facts, presentations, concept definitions) plus a shared
ticker map into one nested document per accepted filing, loads those documents
into a landing table, flattens them into balance-sheet, cash-flow and income
fact tables, checks their quality, and answers reporting questions such as one
company's totals by accounting concept.

Every function takes and returns DataFrames; paths are arguments.  Nothing is
collected to the driver except small parameter lookups and verdict rows.
"""

__all__ = ["options", "schemas", "session"]

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so a cluster needs no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
