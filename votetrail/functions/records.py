"""Log record type predicates and the correlation ID prefix that groups records by request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from votetrail.functions.columns import ColumnOrName
from votetrail.functions.lsql import SQL_MARKER, SQL_START

ECID_PREFIX_LENGTH = 36


def family(ecid: ColumnOrName, prefix_length: int = ECID_PREFIX_LENGTH) -> Column:
    """Return the correlation ID prefix shared by all records of a request."""
    return F.substring(ecid, 1, prefix_length)


def is_vote() -> Column:
    """Return true if the record contains a thumbs-up, a thumbs-down or any other feedback."""
    return F.col("feedback").isNotNull()


def is_request() -> Column:
    """Return true if the record is a user question. Excludes votes, which repeat the question."""
    return F.col("utterance").isNotNull() & F.col("feedback").isNull()


def is_sql_line() -> Column:
    """Return true if the record's message contains assistant-generated SQL. Never returns null."""
    message = F.col("message")
    return (
        message.isNotNull() & message.contains(SQL_MARKER) & message.contains(SQL_START)
    )
