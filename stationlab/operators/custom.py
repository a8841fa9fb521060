"""Your own functions over groups: one that sees all rows of a small group, or an aggregate whose parts merge."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Groups whose states a task holds before it passes them on.
HELD_STATES = 50_000


def group_function(rows: DataFrame, keys: Sequence[str], function: Callable[[pd.DataFrame], dict | None], columns: str) -> DataFrame:
    """One row per group: the keys and what ``function`` makes of the group's rows, or no row where it returns None.

    ``columns`` declares the values as in ``"n long, slope double"``; ``function`` returns them by name. A group's rows
    come to one task at once, so use keys that bound them (a station and month, not a station); for larger groups write
    a :class:`MergeableAggregate`. Rows whose keys are equal, nulls included, form one group.
    """
    names = [field.split()[0] for field in columns.split(",")]

    def apply(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        found = function(frame)
        values = [] if found is None else [(*key, *(found[name] for name in names))]
        return pd.DataFrame(values, columns=[*keys, *names])

    return rows.groupBy(*keys).applyInPandas(apply, f"{_declared(rows, keys)}, {columns}")


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of your own: ``partial`` turns some rows of a group into a state, a list of numbers of fixed length;
    ``merge`` joins two states in any order; ``finish`` makes the values that ``columns`` declares."""

    partial: Callable[[pd.DataFrame], Sequence[float]]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], tuple]
    columns: str


def aggregate_groups(rows: DataFrame, keys: Sequence[str], aggregate: MergeableAggregate) -> DataFrame:
    """One row per group: the keys and the aggregate's values.

    Every task reduces its own rows to one state per group, and only states are shuffled. They are merged one by one in
    the order of the keys, so neither a group nor its states ever have to fit in memory.
    """
    names, declared = [field.split()[0] for field in aggregate.columns.split(",")], _declared(rows, keys)

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for key, part in frame.groupby(list(keys), dropna=False, sort=False):
                key, state = _plain(key), np.asarray(aggregate.partial(part), float)
                held[key] = aggregate.merge(held[key], state) if key in held else state
            if len(held) > HELD_STATES:
                yield pd.DataFrame([(*key, state) for key, state in held.items()], columns=[*keys, "state"])
                held.clear()
        yield pd.DataFrame([(*key, state) for key, state in held.items()], columns=[*keys, "state"])

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for frame in frames:
            done = []
            for *key, part in frame.itertuples(index=False, name=None):
                key, part = _plain(key), np.asarray(part, float)
                if key == current:
                    state = aggregate.merge(state, part)
                else:
                    if current is not None:
                        done.append((*current, *aggregate.finish(state)))
                    current, state = key, part
            yield pd.DataFrame(done, columns=[*keys, *names])
        if current is not None:
            yield pd.DataFrame([(*current, *aggregate.finish(state))], columns=[*keys, *names])

    states = rows.mapInPandas(reduce, f"{declared}, state array<double>")
    return states.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(combine, f"{declared}, {aggregate.columns}")


def _plain(key: Sequence) -> tuple:
    """Key values that compare: every kind of missing value is None."""
    return tuple(None if pd.isna(k) else k for k in key)


def _declared(rows: DataFrame, keys: Sequence[str]) -> str:
    types = dict(rows.dtypes)
    return ", ".join(f"{key} {types[key]}" for key in keys)
