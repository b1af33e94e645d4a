"""velograph: trip-network and follower-graph analytics on Spark DataFrames.

The package turns bike-share trip feeds and raw export files into directed
station graphs (plain vertex and edge DataFrames) and answers questions about
them at scale: busiest stations in a time window, nearest linked stations,
weighted shortest paths with routes, PageRank, components, and user-defined
neighbourhood aggregates and vertex programs. A second graph, riders and who
follows whom, is loaded from raw text lines and analysed with the same
operators.

Layout:

* ``sources``   -- reading tables and parsing raw text lines into typed rows
* ``functions`` -- column expressions (haversine, strict instants, hashing)
* ``operators`` -- DataFrame operators: trip cleaning, graph primitives,
  iterative graph algorithms, sketches and a rider classifier
* ``plans``     -- named jobs over a data folder, one per question answered
* ``streaming`` -- Structured Streaming jobs over the ride feed and exports
"""

__version__ = "0.1.0"
