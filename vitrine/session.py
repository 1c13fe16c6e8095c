"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Stage tables, models and lineage checkpoints live below it, so every executor
    and a restarted job can read them. Only a local-mode session without the
    setting gets a scratch folder of its own; a cluster without it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="vitrine-work-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location below the work root for one output."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read JSON objects that name a key twice, as feeds do; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once and must be identical each time
    (for example ids derived from partition positions), and to keep a lost
    executor from forcing a recomputation of a long lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it small.

    The count runs a cheap job; above ``max_rows`` the plain DataFrame is
    returned and the join shuffles (with adaptive skew handling) instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_in_place(wide: DataFrame, narrow: DataFrame, keys: list[str], how: str = "inner",
                  slice_rows: int = 2_000_000, most_slices: int = 16) -> DataFrame:
    """Join ``wide``, which lies in storage, with rows of few columns without moving the wide rows.

    ``narrow`` should be materialised. If it has more than ``slice_rows`` rows it is broadcast in
    slices by a hash of the keys, and ``wide`` is read once for each slice. Only a table
    of more than ``most_slices`` slices makes both sides shuffle.
    """
    slices = max(1, -(-narrow.count() // max(1, slice_rows)))
    if slices == 1 or slices > most_slices:
        return wide.join(F.broadcast(narrow) if slices == 1 else narrow, keys, how)
    number = F.pmod(F.xxhash64(*keys), F.lit(slices))
    parts = [wide.where(number == i).join(F.broadcast(narrow.where(number == i)), keys, how) for i in range(slices)]
    return reduce(DataFrame.unionByName, parts)
