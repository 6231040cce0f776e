"""Multi-hop shuffle routing that partitions keys into many buckets, with a fan-out of at most a few thousand per task.

With one bucket per few megabytes, a large corpus has more buckets than a task has keys, so a direct shuffle would
transfer keys one at a time. Instead, keys take several hops, each of which determines one digit of their bucket id.
Intermediate tasks aggregate their input before forwarding it, so hot keys are summed by tree aggregation.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, GroupedData

from tallyworks.llm.arrays import hash_integers

FAN_OUT = 8192
MAX_PARTITIONS = 100_000


def group_round_robin(df: DataFrame, group_col: str, num_groups: int) -> GroupedData:
    """Assign group ids in ``range(num_groups)`` to partitions round-robin, avoiding the skew of hash partitioning."""
    return df.repartitionById(min(num_groups, MAX_PARTITIONS), group_col).groupBy(
        group_col
    )


@dataclass(frozen=True)
class Network:
    """A series of ``hops`` shuffles with ``tasks`` tasks each. A task id has one base-``radix`` digit per hop."""

    hops: int
    radix: int

    @classmethod
    def reaching(cls, num_buckets: int, fan_out: int = FAN_OUT) -> "Network":
        hops = max(math.ceil(math.log(num_buckets, fan_out)), 1)
        return cls(hops, math.ceil(num_buckets ** (1 / hops)))

    @property
    def tasks(self) -> int:
        return self.radix**self.hops

    def targets(self, hashes: np.ndarray, hop: int, sender: int) -> np.ndarray:
        """Return each key's target task id, which differs from the sender's id only in the digit for this hop."""
        stride = self.radix**hop
        sender = sender % self.tasks
        digits = (hash_integers(hashes, hop) % np.uint64(self.radix)).astype(np.int32)
        return sender + (digits - sender // stride % self.radix) * stride
