"""Match analytics on Spark.

Loads nested match documents into a bronze table, flattens them into silver
event tables, cleans and places kills on map images, builds a match catalog
from stored web pages, replicates lake files, and trains boosted-tree models of
the focus team's chance of winning a round.  Every job is a DataFrame plan;
the modules are grouped as:

* ``sources``   - reading and writing tables, documents, pages and CSV
* ``functions`` - Column expressions (text cleaning, teams, geometry, HTML)
* ``operators`` - DataFrame-to-DataFrame building blocks (flatten, merge, joins)
* ``plans``     - named jobs that read the input folder and return a result
* ``streaming`` - Structured Streaming versions of the ingestion jobs
"""

__all__ = ["config", "session"]
