"""Salted join that mitigates data skew by distributing hot keys across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_by: Column | str,
    how: str,
) -> DataFrame:
    """Perform an inner or left join, salting `skewed_df` with the hash of `salt_by`.

    Each `lookup_df` row is replicated only for the salts present for its key, which costs a second scan of `skewed_df`.
    """
    salted_df = skewed_df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
