"""tessera: event and activity analytics on Spark.

Three workloads share one set of DataFrame operators:

* trips   -- bike-share demand by station, route, hour, weekday and rider type;
* exams   -- nested assessment attempts delivered as JSON messages;
* game    -- purchase and guild events joined to players and item catalogs.

Everything is expressed with the DataFrame API so that Catalyst can prune
columns, push filters into the Parquet scan and choose join strategies; no
RDDs and no row-at-a-time Python run on the default paths.
"""

__version__ = "0.1.0"
