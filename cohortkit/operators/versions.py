"""Pick one version per key.

All pickers here are aggregations, ``min``/``max`` over a struct whose
leading fields are the ordering and whose trailing fields are the payload.
Struct comparison is field by field with NULL lowest, so the choice is fully
determined, and the aggregate runs partially on the map side before the
shuffle; a key with millions of versions never gathers them in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Attribute tuple of a patient row, in the order used to compare versions.
PATIENT_TUPLE = ("BIRTHDATE", "DEATHDATE", "FIRST", "LAST", "GENDER", "RACE",
                 "ETHNICITY", "ZIP")

# Version order of an encounter row: newest load first, then larger amounts.
ENCOUNTER_VERSION_ORDER = ("ingested_at", "TOTAL_CLAIM_COST", "PAYER_COVERAGE")


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 greatest: bool = True, count_as: str | None = None,
                 payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest (or
    least), ties broken by the remaining columns.  ``count_as`` adds the
    number of rows per key."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in (payload if payload is not None else df.columns)
            if c not in keys and c not in order]
    fields = order + rest
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    agg = F.max(packed) if greatest else F.min(packed)
    aggs = [agg.alias("_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_pick.f{i}").alias(c) for i, c in enumerate(fields)]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def latest_encounters(encounters: DataFrame, count_as: str | None = None,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of each encounter: non-NULL Id, greatest ingested_at,
    then greatest TOTAL_CLAIM_COST, then greatest PAYER_COVERAGE.

    ``columns`` limits the carried payload to what the caller uses, so the
    scan reads only those columns (a struct built before an aggregate is not
    pruned afterwards).
    """
    df = encounters.where(F.col("Id").isNotNull())
    if columns is not None:
        keep = ["Id", *ENCOUNTER_VERSION_ORDER]
        df = df.select(*keep, *[c for c in columns if c not in keep])
    return pick_per_key(df, ["Id"], ENCOUNTER_VERSION_ORDER, greatest=True, count_as=count_as)


def encounter_versions(encounters: DataFrame, *order: str) -> DataFrame:
    """Current version of each encounter with the columns ``order``: the newest load, ties by
    the greatest ``order``.  Every returned column takes part in the choice, so it is never arbitrary."""
    rows = encounters.where(F.col("Id").isNotNull()).select("Id", "ingested_at", *order)
    return pick_per_key(rows, ["Id"], ["ingested_at", *order])


def reading_versions(messages: DataFrame, *order: str) -> DataFrame:
    """One row per message_id with VALUE and the columns ``order``: the copy that arrived first,
    ties by the smallest VALUE, then ``order`` (NULL first)."""
    rows = messages.select("message_id", "arrived_at", "VALUE", *order)
    return pick_per_key(rows, ["message_id"], ["arrived_at", "VALUE", *order], greatest=False)


def first_copies(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per message_id: the copy that arrived first, ties by the
    smallest VALUE with NULL first.  Redelivered and exact copies collapse.
    ``columns`` limits the carried payload (and so the scan)."""
    if columns is not None:
        keep = ["message_id", "arrived_at", "VALUE"]
        messages = messages.select(*keep, *[c for c in columns if c not in keep])
    return pick_per_key(messages, ["message_id"], ["arrived_at", "VALUE"], greatest=False)


def chosen_patient_rows(extract: DataFrame, per: Sequence[str] = ("delivery",),
                        attributes: Sequence[str] = PATIENT_TUPLE) -> DataFrame:
    """One row per non-NULL Id and ``per`` group: when an Id has differing
    rows there, the one whose attribute tuple sorts greatest (NULL lowest)."""
    cols = ["Id", *per, *attributes]
    return pick_per_key(extract.where(F.col("Id").isNotNull()).select(*cols),
                        ["Id", *per], list(attributes), greatest=True, payload=[])


def tuple_struct(columns: Sequence[str]) -> Column:
    """A struct of ``columns`` for NULL-safe whole-tuple comparison."""
    return F.struct(*[F.col(c) for c in columns])


def merge_versions(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                   order: Sequence[str], count_col: str = "versions") -> DataFrame:
    """Merge new rows into a current table holding one row per key and the
    number of rows seen per key.

    ``incoming`` holds raw rows (without ``count_col``); they are picked and
    counted per key, then combined with ``current``: the greater ``order``
    tuple wins and the counts add up.  Both steps are map-side combinable
    aggregations.
    """
    picked = pick_per_key(incoming, keys, order, greatest=True, count_as=count_col)
    if current is None:
        return picked
    both = current.select(*picked.columns).unionByName(picked)
    payload = [c for c in picked.columns if c not in (*keys, *order, count_col)]
    fields = [*order, *payload]
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    merged = both.groupBy(*keys).agg(F.max(packed).alias("_pick"),
                                     F.sum(count_col).cast("long").alias(count_col))
    return merged.select(*keys, *[F.col(f"_pick.f{i}").alias(c) for i, c in enumerate(fields)],
                         count_col).select(*picked.columns)
