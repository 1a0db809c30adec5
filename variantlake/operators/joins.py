"""Join shapes that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_skewed_right(left: DataFrame, right: DataFrame, on: str | list[str],
                           left_keys: DataFrame | None = None,
                           keys_never_null: bool = False) -> DataFrame:
    """``left LEFT JOIN right`` for a ``right`` side with hot keys.

    Adaptive execution can split a skewed partition only on a side whose rows
    the join does not preserve, which for a left join is ``left``, while the
    hot keys sit in ``right``. So the join is run as an inner join against
    ``right`` plus one placeholder row (right columns null) for each left key
    that has no right row. Every left row then finds a partner, hot keys can
    be split on either side, and ``left`` (often the costly side) is evaluated
    once.

    The keys lacking a right row are the key values of ``left_keys`` (a cheap
    source of the left side's keys, such as the key column of the table it
    was built from; ``left`` itself when not given) minus the distinct right
    keys. Those are aggregated before the shuffle, so a hot key collapses to
    one row. Null keys never match, as in a plain equi-join: left rows with a
    null key are kept with null right columns, a step that re-reads ``left``
    and is skipped when ``keys_never_null`` says the left keys are never null.
    """
    keys = [on] if isinstance(on, str) else list(on)
    extra = [c for c in right.columns if c not in keys]
    domain = (left_keys if left_keys is not None else left).select(*keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    missing = (domain.filter(not_null).distinct()
               .join(right.select(*keys).filter(not_null).distinct(), keys, "left_anti"))
    nulls = {c: F.lit(None).cast(right.schema[c].dataType) for c in extra}
    right_ext = right.unionByName(missing.withColumns(nulls).select(*right.columns))
    out = left.join(right_ext, keys, "inner")
    if not keys_never_null:
        null_rows = left.filter(~not_null).withColumns(nulls)
        out = out.unionByName(null_rows.select(*out.columns))
    return out


def join_complete_keys(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """``left.join(right, on, how)`` where the keys of ``right`` are never null.

    For a plain equality the optimizer filters out null keys, one filter per key, where the tables
    are read. A key that is worked out from text, such as a canonical contig, is then worked out
    again in each filter, for every row. The null-safe comparison needs no filter, and null still
    matches nothing, as ``right`` has no null to match.
    """
    theirs = right.withColumnsRenamed({k: f"_right_{k}" for k in on})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in on])
    joined = left.join(theirs, same, how).drop(*[f"_right_{k}" for k in on])
    return joined.select(*on, *[c for c in joined.columns if c not in on])


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, on: str | list[str],
                              spread: int = 1024, right_keys_never_null: bool = False) -> DataFrame:
    """``left LEFT JOIN right`` where many left rows have a null key part.

    The join runs on the keys and a salt: 0 on every right row and on left rows with a complete
    key, and 1..``spread`` on the others. Null keys still match nothing, but they hash to ``spread``
    partitions instead of one. ``left`` is read once, so joins can be chained. The salt is a hash of
    the row's values, not of its position, so a task recomputed after a lost executor sends every row
    where the first attempt did. ``right_keys_never_null`` says that ``right`` has no null keys to
    filter out (see ``join_complete_keys``).
    """
    keys = [on] if isinstance(on, str) else list(on)
    salt = "_null_salt"
    complete = reduce(lambda a, k: a & F.col(k).isNotNull(), keys, F.lit(True))
    spread_ids = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread)) + 1
    salted = left.withColumn(salt, F.when(complete, F.lit(0)).otherwise(spread_ids))
    # Always 0, but worked out from the row: the optimizer would take a constant out of the join's
    # keys, and with it the salt out of the shuffle.
    zero = F.pmod(F.xxhash64(*keys), F.lit(1))
    right, join_keys = right.withColumn(salt, zero), [*keys, salt]
    joined = (join_complete_keys(salted, right, join_keys, "left") if right_keys_never_null
              else salted.join(right, join_keys, "left"))
    return joined.drop(salt)
