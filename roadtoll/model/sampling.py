"""Oversample the minority class (fatalities) and split rows into training and test sets.

Every operation runs in a single pass without a shuffle. Random sampling depends on row order, which
is nondeterministic after a shuffle, so materialize the result before reading it more than once.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    conv,
    explode,
    expr,
    lit,
    md5,
    rand,
    sequence,
    substring,
    when,
)

from roadtoll.functions.codes import is_killed

# Settings from the study: oversample fatalities 12x and use 70% of the rows for training.
KILLED_COPIES = 12
TRAIN_SHARE = 0.7
SEED = 0

_DIGEST_DIGITS = 4


def class_weight(n_copies: int = KILLED_COPIES) -> Column:
    """Return each row's class weight: ``n_copies`` for fatalities, otherwise 1."""
    return when(is_killed(), n_copies).otherwise(1)


def copy_killed(df: DataFrame, n_copies: int = KILLED_COPIES) -> DataFrame:
    """Emit fatality rows exactly ``n_copies`` times and others once, numbered by ``copy_no``."""
    return df.withColumn("copy_no", explode(sequence(lit(1), class_weight(n_copies))))


def poisson_sample_killed(
    df: DataFrame, mean: float = KILLED_COPIES, seed: int = SEED
) -> DataFrame:
    """Sample fatality rows with replacement and keep all other rows once.

    Each fatality row gets a Poisson-distributed number of copies. Drawing that number inline
    avoids the second input scan that a union with a sample would require.
    """
    n_copies = when(is_killed(), _poisson_quantile("draw", mean)).otherwise(1)
    return (
        df.withColumn("draw", rand(_stream_seed(seed, 1)))
        .withColumn("copy", explode(array_repeat(lit(0), n_copies)))
        .drop("draw", "copy")
    )


def downsample(
    df: DataFrame, n_rows: int, target_rows: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample ``n_rows`` input rows down to an expected size of at most ``target_rows``."""
    if target_rows < 1:
        raise ValueError("A sample needs at least one row.")
    return df.sample(min(target_rows / n_rows, 1.0), _stream_seed(seed, 2))


def random_split_column(train_share: float = TRAIN_SHARE, seed: int = SEED) -> Column:
    """Assign each row to 'train' or 'test' independently at random."""
    return when(rand(_stream_seed(seed, 0)) < train_share, "train").otherwise("test")


def accident_split_column(train_share: float = TRAIN_SHARE, seed: int = SEED) -> Column:
    """Assign 'train' or 'test' by accident number hash, unaffected by row order or new data."""
    digest = md5(concat(lit(f"{seed}:"), col("num_acc").cast("string")))
    bucket = conv(substring(digest, 1, _DIGEST_DIGITS), 16, 10).cast("int")
    return when(bucket < int(train_share * 16**_DIGEST_DIGITS), "train").otherwise(
        "test"
    )


def _stream_seed(seed: int, stream_id: int) -> int:
    """Derive a random stream's seed. Spark adds the partition index, so seeds must be far apart."""
    return seed + (stream_id << 32)


def _poisson_quantile(uniform_column: str, mean: float) -> Column:
    """Convert a uniform draw to a Poisson count by counting the CDF values below it.

    The CDF is tabulated until the remaining tail probability is below 1e-16.
    """
    counts = range(math.ceil(mean + 10 * math.sqrt(mean) + 10))
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts)
    cdf_sql = ", ".join(f"{cumulative!r}D" for cumulative in itertools.accumulate(pmf))
    sorted_sql = f"sort_array(concat(array({cdf_sql}), array({uniform_column})))"
    return expr(f"int(array_position({sorted_sql}, {uniform_column})) - 1")
