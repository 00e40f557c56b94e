"""batterbox: pitch-by-pitch hitting analytics on Spark.

From a feed with one row per pitch it computes, for every batter at once, the tables behind a hitting report
(batting lines, swing and contact profiles, pitch-type splits, zone grids, chart points), data-quality audits
of the feed, batch and streaming jobs that keep them current, and a few learned models.
"""

__version__ = "0.1.0"
