"""Continuous scoring of arriving application requests.

Scoring is stateless per record and uses the same expressions as the batch
job, so arrival order and micro-batch boundaries cannot change a row.  The
scorecard or the trained model is read once when the queries are built, so a
restart takes up the newest one.  Scored rows and rejects go to two append-mode Parquet sinks,
each with its own checkpoint: the file sink's commit log makes a restart
resume without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskweave.sources.requests import validated_applications


def start_application_scoring(stream: DataFrame, score: Callable[[DataFrame], DataFrame], scored_dir: str, rejects_dir: str,
                              checkpoint_dir: str, available_now: bool = True,
                              processing_time: str | None = None) -> list[StreamingQuery]:
    """Start the scored-rows and rejects queries over one stream of logged requests.

    ``score`` turns requests into scored rows, as for example the
    ``score_applications`` of a ``ServedModel`` just loaded does.
    """
    scored = score(stream)
    rejects = validated_applications(stream).where(~F.col("accepted"))
    queries = []
    for name, df, path in (("scored", scored, scored_dir), ("rejects", rejects, rejects_dir)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path)
                  .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}"))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries
