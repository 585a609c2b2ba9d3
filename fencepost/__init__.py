"""fencepost: spatial event-pattern detection on Spark.

Located sensor events arrive on a message topic or in files.  The library
decodes them into node records, gives each a point or a circular footprint,
and finds sequence patterns over them -- an event that follows another and
lies inside a geofence, or one whose footprint overlaps the events just before
it -- in batch and on Structured Streaming, with the same Column predicates.
"""

__version__ = "0.1.0"
