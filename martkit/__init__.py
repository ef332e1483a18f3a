"""martkit: a PySpark library that turns messy all-text retail extracts into a
star schema (calendar, store, category and service-area dimensions, a weighted
store-area bridge and an order fact) and reports on it at scale.

Subpackages:

* ``functions`` -- column expressions: text folding, tolerant parsers, exact rounding.
* ``sources``   -- staging readers with declared all-text schemas and table writers.
* ``operators`` -- generic DataFrame-in, DataFrame-out operators (profiling, keys,
  lookups, load checks, near matching, latest state).
* ``plans``     -- the retail mart: dimensions, fact, reports and checks as jobs.
* ``streaming`` -- Structured Streaming versions of the fact load and state upkeep.
"""

__version__ = "0.1.0"
