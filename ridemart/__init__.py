"""ridemart: a bike-share warehouse built as Spark DataFrame jobs.

Raw ride, payment, rider and station feeds are loaded as text (bronze), typed
(silver) and modelled as a star schema of two facts and five dimensions (gold).
Reports on ride time and spending, data checks and streaming ingest run on top.
"""

__version__ = "0.1.0"
