"""georisk: location-risk analytics on Spark.

Builds a scored grid of 0.01-degree cells from geotagged incident records,
joins points, journeys and radius queries to it, derives model features,
trains and evaluates a random-forest risk classifier, turns location pings
into risk levels and notifications, and retrains from user feedback.
Every job is a DataFrame (or Structured Streaming) plan over whole tables.
"""

__version__ = "0.1.0"
