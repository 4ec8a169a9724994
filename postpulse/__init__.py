"""postpulse: social-post lake and warehouse analytics on Spark.

Landed search pages and JSON lines become typed posts and authors; the
warehouse models remove repeats, attach authors and build time-bucketed
activity marts with running totals.  A second flow snapshots, validates and
loads a relational catalogue of titles through CSV, JDBC and the Spark
catalog.  Everything is expressed with DataFrame, SQL and Structured
Streaming operators so that Catalyst plans the work.
"""

__version__ = "0.1.0"
