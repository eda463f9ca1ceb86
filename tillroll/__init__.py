"""tillroll: clean, check, load and report sales transactions with Spark.

The package is a set of DataFrame-to-DataFrame functions built from Spark
built-ins, grouped as:

* ``tillroll.functions``  column expressions (dates, prices, quantities, text)
* ``tillroll.operators``  DataFrame operators (cleaning, checks, star schema,
  reports, de-duplication, dataset expansion)
* ``tillroll.sources``    readers and writers (tables, JSON records, landing feed)
* ``tillroll.plans``      end-to-end jobs that read stored tables and return a result
* ``tillroll.streaming``  Structured Streaming versions of the cleaning and reports
"""

__version__ = "0.1.0"
