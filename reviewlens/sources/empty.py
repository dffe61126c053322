"""Sources that may be missing: an absent or failed source becomes an empty table."""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.sources.tables import write_stage

log = logging.getLogger(__name__)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A typed zero-row table."""
    return spark.createDataFrame([], schema)


def scan_or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: T.StructType,
                  name: str = "source") -> DataFrame:
    """Run ``read`` to its end; if the source is missing or unreadable, log it and return zero rows.

    A damaged file only shows when its rows are read, so they are read here, once, into
    the shared work folder. Let ``read`` select or count what is needed, not more. The
    fallback is opt-in: callers that want a failure to stop the run call ``read`` directly.
    """
    try:
        df = read()
        return write_stage(df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]), name)
    except (PySparkException, Py4JJavaError, OSError) as exc:  # failed tasks come as the plain Java error
        log.warning("source %s unavailable, continuing with no rows: %s", name, str(exc)[:500])
        return empty(spark, schema)
