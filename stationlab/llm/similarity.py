"""Links between texts whose shingle sets overlap: banded signatures, estimates, exact checks on whole sets.

``similar_links`` finds the links among *items* (distinct shingle sets with an ``id``, a ``size`` and a byte
signature ``registers``). Work stays linear in the size of a group of near copies:

1. Every band of registers is a bucket. Each member of a bucket is compared with the bucket's smallest id only.
2. Links found that way are joined into components. Members of one bucket that are already connected need no
   comparison; those that are not are compared with each other, in blocks, inside the tasks: first on their
   registers, then on their shingles. Of the links between two components a task passes on only one.

A pair is checked on the whole sets of both texts before it counts as a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm import textscan
from stationlab.llm.components import components, contracted, labels
from stationlab.operators.common import broadcast_if_small, checkpointed

#: Members of a bucket that meet in one task; larger buckets are compared block against block.
BLOCK = 1024

Shingles = Callable[[textscan.Texts], tuple[np.ndarray, np.ndarray]]
Estimate = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass
class Layout:
    """What the tasks need to know of the rows they compare. Rows without registers have a ``width`` of 0."""

    width: int
    rows_per_band: int
    fine_width: int
    estimate: Estimate
    percent: int
    #: Of the shingle keys. Links found by 32 bits are likely ones, those found by 64 need no other check.
    keys: type = np.uint32


def shared_shingles(a: pa.Array, b: pa.Array, shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Per row, how many distinct shingles both texts have, and how many either has."""
    both, either, row = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), 0
    while row < len(a):
        left = next(textscan.chunks(a.slice(row)))
        right = next(textscan.chunks(b.slice(row, len(left))))
        n = len(right)
        if n < len(left):
            left = next(textscan.chunks(a.slice(row, n)))
        (keys_a, first_a), (keys_b, first_b) = shingles(left), shingles(right)
        merged = np.sort(np.concatenate((keys_a, keys_b)))
        twice = merged[1:][merged[1:] == merged[:-1]] >> textscan.KEY_BITS
        both[row: row + n] = np.bincount(twice.astype(np.int64), minlength=n)
        either[row: row + n] = np.diff(first_a) + np.diff(first_b) - both[row: row + n]
        row += n
    return both, either


def _registers(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def bucket_links(batches: Iterator[pa.RecordBatch], layout: Layout) -> Iterator[pa.RecordBatch]:
    """Links between unconnected members of a bucket, one for each two components that they join.

    Rows come sorted by bucket; a bucket cut by the end of a batch is carried over to the next.
    """
    held: pa.Table | None = None
    joined: dict[int, int] = {}
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        bucket = rows["bucket"].to_numpy()
        cut = int(np.searchsorted(bucket == bucket[-1], True)) if len(bucket) else 0
        held = rows.slice(cut)
        yield from _links_within(rows.slice(0, cut), layout, joined)
    if held is not None:
        yield from _links_within(held, layout, joined)


def _links_within(rows: pa.Table, layout: Layout, joined: dict[int, int]) -> Iterator[pa.RecordBatch]:
    if rows.num_rows < 2:
        return

    def root(component: int) -> int:
        while (above := joined.get(component, component)) != component:
            joined[component] = joined.get(above, above)
            component = above
        return component

    rows = rows.combine_chunks()
    bucket, item, component, size, block, nth = (rows[c].to_numpy() for c in ("bucket", "id", "component", "size", "block", "nth"))
    across = rows["across"].to_numpy(zero_copy_only=False)
    registers = _registers(rows["registers"], layout.width) if layout.width else np.zeros((len(bucket), 0), np.uint8)
    fine = _registers(rows["fine"], layout.fine_width) if layout.fine_width else registers
    sets = [np.frombuffer(x, layout.keys) for x in rows["shingles"].to_pylist()]
    at, step, links = np.arange(len(bucket)), 0, []
    while True:
        step += 1
        at = at[at + step < len(bucket)]
        at = at[bucket[at] == bucket[at + step]]
        if not len(at):
            break
        a, b = at, at + step
        smaller, larger = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        unsure = (component[a] != component[b]) & ~(across[a] & (block[a] == block[b])) & (100 * smaller >= layout.percent * larger)
        a, b = a[unsure], b[unsure]
        if not len(a):
            continue
        if layout.width:  # a pair that also met in an earlier band is left to that band's bucket
            alike = (registers[a] == registers[b]).reshape(len(a), -1, layout.rows_per_band).all(2)
            here = alike.argmax(1) == nth[a]
            a, b = a[here], b[here]
        if len(a):
            likely = layout.estimate(fine[a], fine[b], size[a], size[b])
            for x, y in zip(a[likely].tolist(), b[likely].tolist()):
                left, right = root(int(component[x])), root(int(component[y]))
                if left == right:
                    continue
                slot = np.minimum(np.searchsorted(sets[y], sets[x]), len(sets[y]) - 1)
                both = int((sets[y][slot] == sets[x]).sum())
                if 100 * both >= layout.percent * (len(sets[x]) + len(sets[y]) - both):
                    joined[max(left, right)] = min(left, right)
                    links.append((int(item[x]), int(item[y])))
    if links:
        yield pa.RecordBatch.from_arrays([pa.array([min(x) for x in links]), pa.array([max(x) for x in links])], ["a", "b"])


def similar_links(items: DataFrame, texts_of: Callable[[DataFrame], DataFrame], *, width: int, rows_per_band: int,
                  shingles: Shingles, estimate: Estimate, percent: int,
                  finer: tuple[int, Callable[[textscan.Texts], list[bytes]], Estimate] | None = None) -> DataFrame:
    """Components of ``items`` under "distinct shingles shared >= ``percent`` % of those in either text".

    ``items``: ``id`` long, ``size`` long, ``registers`` binary of ``width`` bytes, checkpointed. ``texts_of``
    returns ``id`` and ``text`` of the ids it is given. ``estimate`` tells from the registers and sizes of pairs
    which may be links. Short signatures leave many pairs of one bucket open; ``finer`` (width, signature of
    texts, estimate) then gives longer ones to the members that meet each other in the second step.
    Returns ``node`` and ``component`` (its smallest id) for items linked with others.
    """
    bands = items.select("id", F.explode(F.expr(
        f"transform(sequence(0, {width // rows_per_band - 1}), "
        f"i -> struct(i as nth, xxhash64(i, substring(registers, i * {rows_per_band} + 1, {rows_per_band})) as band))")).alias("b"))
    bands = bands.select("id", "b.nth", "b.band")
    shared = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = checkpointed(bands.join(shared, "band"))
    met = checkpointed(members.select("id").distinct())
    texts = checkpointed(texts_of(broadcast_if_small(met)))

    def checked(pairs: DataFrame) -> DataFrame:
        """The pairs that are links by their whole shingle sets."""
        whole = (pairs.distinct().join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a"))

        def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                both, either = shared_shingles(batch["text_a"], batch["text_b"], shingles)
                yield batch.select(["a", "b"]).filter(pa.array((100 * both >= percent * either) & (either > 0)))

        return checkpointed(whole.mapInArrow(linked, "a long, b long"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = estimate(_registers(batch["registers_a"], width), _registers(batch["registers_b"], width),
                                batch["size_a"].to_numpy(), batch["size_b"].to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    signed = items.select("id", "size", "registers").join(broadcast_if_small(met), "id", "left_semi")
    with_hub = (members.where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
                .join(signed.toDF("b", "size_b", "registers_b"), "b").join(signed.toDF("a", "size_a", "registers_a"), "a"))
    links = checked(with_hub.mapInArrow(likely, "a long, b long"))
    # Two passes label most of a group alike, which is enough to skip its pairs; the rest costs comparisons only.
    links = contracted(contracted(links))
    groups = labels(links)

    placed = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "nth", "members", "id", F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    fine_width, fine_sign, fine_estimate = finer or (0, None, estimate)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's shingles in 32 bits, sorted, and its longer signature."""
        for batch in batches:
            for chunk in textscan.chunks(batch["text"]):
                keys, first = shingles(chunk)
                short = [np.unique(keys[a:b].astype(np.uint32)).tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                fine = fine_sign(chunk) if fine_sign else [b""] * len(chunk)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(chunk.lo, len(chunk)), pa.array(short, pa.binary()),
                                                  pa.array(fine, pa.binary())], ["id", "shingles", "fine"])

    waiting = checkpointed(placed.join(mixed.select("band"), "band"))
    ids = checkpointed(waiting.select("id").distinct())
    details = texts.join(broadcast_if_small(ids), "id", "left_semi").mapInArrow(opened, "id long, shingles binary, fine binary")
    # A bucket of n blocks gives every member to the n pairs of blocks that its own block is part of.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = (waiting.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("bucket", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")))
             .withColumn("across", F.col("block") != F.col("other"))
             .join(signed, "id").join(details, "id")
             .select("bucket", "nth", "id", "component", "size", "block", "across", "registers", "shingles", "fine"))
    layout = Layout(width, rows_per_band, fine_width, fine_estimate, percent)
    found = (dealt.repartition("bucket").sortWithinPartitions("bucket", "id")
                  .mapInArrow(lambda batches: bucket_links(batches, layout), "a long, b long"))
    more = checked(found)
    return components(links.union(more))
