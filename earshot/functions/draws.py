"""Seeded, hash-based random values that are deterministic across task retries and partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    log,
    md5,
    shiftrightunsigned,
    xxhash64,
)

SEED = 42


def draw_order(*keys: str, seed: int = SEED) -> Column:
    """Return a pseudorandom sort key that any SQL engine can reproduce: the MD5 digest of 'seed|key|key...'."""
    return md5(
        concat_ws("|", lit(str(seed)), *(col(key).cast("string") for key in keys))
    )


def seed_to_bytes(seed: int) -> Column:
    """Encode the seed's low 32 bits for hashing. Spark would inline a numeric literal and recompile for every seed."""
    return lit((int(seed) % (1 << 32)).to_bytes(4, "little"))


def uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniform value in (0, 1] that depends only on the seed and the keys."""
    return (shiftrightunsigned(xxhash64(seed_to_bytes(seed), *keys), 11) + 1) / float(
        1 << 53
    )


def exponential(*keys: Column | str, seed: int = SEED) -> Column:
    """Return an exponentially distributed value with mean 1."""
    return -log(uniform(*keys, seed=seed))
