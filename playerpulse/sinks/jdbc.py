"""Appending metric results to a relational-database table through Spark's JDBC sink.

Connection settings (URL, user, password, driver) come from the caller;
nothing here looks up secrets.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def append_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append ``df`` to ``table`` in batched inserts, creating it if absent.

    Each task commits its own rows; keep the written frame small (metric
    results are) or make the target idempotent by period.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)
