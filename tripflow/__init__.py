"""tripflow: trip-record loading, staging and reporting on Apache Spark.

Monthly trip files of several services are read, conformed into one canonical
schema, loaded repeatably (append, insert-only merge, window replacement,
upserts, backfills, streams), cleaned and deduplicated, and summarised into
daily and monthly reports guarded by data-quality checks.
"""

__version__ = "0.1.0"
