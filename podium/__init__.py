"""podium: conference-data ETL and analytics on Spark.

Five landing feeds (events, sessions, in-person attendees, virtual attendees and
poll answers) are gated, loaded into a raw layer, typed into a refined layer and
modelled as a trusted star schema of attendance, poll and satisfaction figures.
Every step is a DataFrame-to-DataFrame function; I/O stays at the edges.
"""

__version__ = "0.1.0"
