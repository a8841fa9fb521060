"""Joins of documents with lists of what to take out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: List entries (16 bytes at most) that may be shipped to every executor: about 60 MB.
MOST_ENTRIES = 4_000_000


def with_lists(docs: DataFrame, lists: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with the list of ``lists`` (``id`` and one array) that belongs to their id, or NULL.

    ``lists`` should be materialised. While all its entries fit they are sent to the documents, which then stay where
    they are; beyond that both sides are shuffled by id. A column of ``docs`` named like the list is replaced.
    """
    name = next(c for c in lists.columns if c != "id")
    entries = lists.agg(F.sum(F.size(name) + 2)).first()[0] or 0
    lists = lists.withColumnRenamed("id", "_listed_id")
    lists = F.broadcast(lists) if entries <= MOST_ENTRIES else lists
    docs = docs.drop(name)
    return docs.join(lists, docs[id_col].cast("long") == lists["_listed_id"], "left").drop("_listed_id")
