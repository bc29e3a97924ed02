"""Hash texts that are split into chunks because they may be too large for a single value."""

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame


def digest_pieces(chunks_df: DataFrame, separator: str = "") -> DataFrame:
    """Return the ``sha256`` hex digest of the ``text`` values for each ``key``, concatenated in ``piece`` order.

    SHA-256 is sequential, so a single task reads all chunks for a key, but it holds only one batch at a time.
    """

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, hashers = [], []

        def flush_digests(count: int) -> pa.RecordBatch:
            digests = pa.array(
                [hasher.hexdigest() for hasher in hashers[:count]], pa.string()
            )
            result = pa.record_batch(
                {"key": pa.array(keys[:count], batch["key"].type), "sha256": digests}
            )
            del keys[:count], hashers[:count]
            return result

        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                if keys[-1:] == [key]:
                    hashers[-1].update(f"{separator}{text}".encode())
                else:
                    keys.append(key)
                    hashers.append(sha256(text.encode()))
            yield flush_digests(len(keys) - 1)
        if keys:
            yield flush_digests(1)

    sorted_df = chunks_df.repartition("key").sortWithinPartitions("key", "piece")
    return sorted_df.mapInArrow(
        hash_partition, chunks_df.select("key").schema[:1].add("sha256", "string")
    )
