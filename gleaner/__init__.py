"""gleaner: incremental profile-page ingestion and survey-text analytics on Spark.

The library reads raw recipient profile pages, extracts typed recipient and
question/answer tables, loads only what is new, keeps the newest version of
each recipient, joins inferred genders, builds a stop-word-free aggregate and
serves ranked noun/verb/adjective counts and word-cloud weights.  Every
operator is a DataFrame -> DataFrame function; the one Python stage is the
HTML parser, which runs once per page inside an Arrow batch.
"""

__all__ = ["session", "schemas", "tables", "jobs"]
