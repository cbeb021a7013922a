"""Turn numeric tables into graphs and graphs into model features, on Spark.

Subpackages:

* ``sources``   -- reading tables and CSV uploads, writing results;
* ``functions`` -- column expressions shared by every job;
* ``operators`` -- cleaning, statistics, graph construction, graph algorithms, features
  and models, each a function from DataFrames to DataFrames;
* ``plans``     -- the jobs a data team runs, each taking a session and a data folder;
* ``streaming`` -- the same work over tables that grow as rows arrive.
"""

__version__ = "0.1.0"
