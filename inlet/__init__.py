"""inlet: land JSON messages and watched-folder files in partitioned Spark tables.

The package is organised by role:

* ``sources``   - read topic logs, watched folders and the schema registry as DataFrames
* ``functions`` - column expressions: payload decoding, JSON typing, CSV decoding, encoding
* ``operators`` - DataFrame-to-DataFrame transforms (dedup, quarantine, audits, profiles)
* ``sinks``     - topic publishing, partitioned and catalog table writes
* ``catalog``   - database, table and view requests applied to the session catalog
* ``streaming`` - micro-batch ingest with staging, quarantine, caps and replay safety
* ``plans``     - runnable jobs: each takes a SparkSession and the folder holding the tables
"""

__version__ = "0.1.0"
