"""Feedback analytics for SQL-writing assistants, on Spark.

The package links each thumbs-up or thumbs-down vote to the user's question and the SQL that the
assistant generated for it:

``sources``    log files, the raw table and the other stored tables
``functions``  column expressions for JSON, timestamps, sentiment, SQL text and words
``operators``  general-purpose joins, rankings and graph algorithms that handle data skew
``plans``      datasets and reports, defined as DataFrame transformations
``streaming``  jobs that incrementally update stored tables as data arrives
``jobs``       entry points that take a SparkSession and a directory of input tables
``reports``    publishing multiple reports from one snapshot of the stored records and votes
``llm``        optional operators that prepare a text corpus for training
"""

__version__ = "0.2.0"
