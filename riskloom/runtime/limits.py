"""Size thresholds at which operators switch to a distributed strategy. They never affect results.

Each is a Spark config property, so it can be tuned with ``--conf`` to suit the available executors.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark config property with a default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows of one group processed by a single task; larger groups are split.
GROUP_ROWS = Limit("spark.riskloom.groupRows", 100_000)

# Target log rows per token-counting task. Each task holds a counter per (user, token) pair in its rows.
TOKEN_TASK_ROWS = Limit("spark.riskloom.tokenTaskRows", 500_000)

# Target transactions and users per feature-building task. Each task holds several sort buffers at once.
FEATURE_TASK_ROWS = Limit("spark.riskloom.featureTaskRows", 150_000)
FEATURE_TASK_USERS = Limit("spark.riskloom.featureTaskUsers", 25_000)

# Broadcast threshold for lookup tables, in uncompressed bytes; larger tables use a shuffle join.
BROADCAST_BYTES = Limit("spark.riskloom.broadcastBytes", 32 * 1024 * 1024)

# Maximum users or files in an IN-list filter; longer lists are stored as a table and joined.
MAX_IN_LIST_USERS = Limit("spark.riskloom.listedUsers", 1_000)

# Maximum vocabulary size for single-pass decomposition; larger vocabularies use an iterative solver.
MAX_DENSE_VOCABULARY = Limit("spark.riskloom.denseVocabulary", 600)
