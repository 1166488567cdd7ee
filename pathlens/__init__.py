"""pathlens: web-journey and marketing-funnel analytics as Spark jobs.

``pathlens.plans`` holds the jobs (each takes a Spark session and the folder of source tables),
``pathlens.operators`` the DataFrame operators they are built from, ``pathlens.functions`` the
column expressions, ``pathlens.sources`` readers, scratch tables and publishing, and
``pathlens.streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
