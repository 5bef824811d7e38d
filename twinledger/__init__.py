"""twinledger: reconcile two systems that ought to report the same numbers, on Spark.

The library reads a reporting-service feed and a warehouse star schema, brings both to one
grain (cleaned keys, summed metrics), aligns them with a full outer join and flags every key
whose metrics differ by at least a tolerance.  Around that core it offers the data-quality,
ingest, incremental and streaming jobs a data team needs to run the comparison every day.

Every operator takes and returns DataFrames or Columns; nothing is collected to the driver
except one-row summaries and small configuration tables.
"""

__version__ = "0.1.0"
