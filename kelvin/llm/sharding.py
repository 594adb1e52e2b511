"""Shards of near-equal size that never part equal texts, by minimax partition.

Texts are ordered by a hash and gathered into a fixed number of atoms; equal texts
share an atom. Over the ordered atom sizes a binary search finds the smallest
capacity with which filling shard after shard needs no more than the wanted
number of shards. The order is then cut as close to even as that capacity
allows. Only atom sizes, whose number is a parameter, ever meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.llm.scratch import written

ROW_OVERHEAD = 8
SLOT_CELLS = 4096

# Shards needed when each takes atoms in order until the next would exceed ``capacity``.
SHARDS_NEEDED = """
aggregate(sizes, named_struct('used', 1, 'fill', 0L),
          (a, s) -> if(a.fill + s <= {capacity}, named_struct('used', a.used, 'fill', a.fill + s),
                       named_struct('used', a.used + 1, 'fill', s)),
          a -> a.used)"""

# The smallest capacity that ``shards`` shards can do with. An even share plus the largest atom always does.
SMALLEST_CAPACITY = f"""
aggregate(sequence(1, 64), named_struct('low', greatest(largest, even), 'high', even + largest),
          (b, i) -> if(b.low >= b.high, b,
                       if({SHARDS_NEEDED.format(capacity="((b.low + b.high) div 2)")} <= {{shards}},
                          named_struct('low', b.low, 'high', (b.low + b.high) div 2),
                          named_struct('low', (b.low + b.high) div 2 + 1, 'high', b.high))),
          b -> b.low)"""

# Bytes before each cut when shards are filled from the right: no cut may lie further left.
LEFTMOST_CUTS = """
aggregate(reverse(sizes), named_struct('fill', 0L, 'left', total, 'cuts', array(total)),
          (a, s) -> if(a.fill + s <= capacity, named_struct('fill', a.fill + s, 'left', a.left - s, 'cuts', a.cuts),
                       named_struct('fill', s, 'left', a.left - s, 'cuts', a.cuts || array(a.left))),
          a -> a.cuts)"""

# Atoms before each cut: a shard closes when it is full, or when stopping is at least as even as going on.
CUTS = """
aggregate(sizes, named_struct('atom', 0, 'fill', 0L, 'before', 0L, 'cuts', cast(array() as array<int>)),
          (a, s) -> if(a.fill + s > capacity
                       or (size(a.cuts) < {shards} - 1 and a.fill > 0
                           and a.before >= coalesce(get(leftmost, {shards} - 1 - size(a.cuts)), 0L)
                           and 2 * a.before + s >= 2 * (size(a.cuts) + 1) * (total / {shards})),
                       named_struct('atom', a.atom + 1, 'fill', s, 'before', a.before + s,
                                    'cuts', a.cuts || array(a.atom)),
                       named_struct('atom', a.atom + 1, 'fill', a.fill + s, 'before', a.before + s, 'cuts', a.cuts)),
          a -> a.cuts)"""


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes ``value`` once, however often ``body`` reads it; a column would be copied into each lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def shard_cuts(atom_sizes: DataFrame, shards: int) -> list[int]:
    """The atom numbers at which a new shard begins, from a table of (atom, bytes)."""
    if not shards > 0:
        raise ValueError("shards must be positive")
    cuts = _let("capacity", SMALLEST_CAPACITY, _let("leftmost", LEFTMOST_CUTS, CUTS))
    row = (
        atom_sizes.agg(
            F.sort_array(F.collect_list(F.struct("atom", "bytes"))).alias("atoms"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("total"),
            F.coalesce(F.max("bytes"), F.lit(0)).alias("largest"),
        )
        .withColumn("even", F.ceil(F.col("total") / shards))
        .withColumn("sizes", F.col("atoms.bytes"))
        .withColumn("cuts", F.expr(cuts.format(shards=shards)))
        .select(F.transform("cuts", lambda c: F.get("atoms.atom", c)).alias("cuts"))
        .first()
    )
    return list(row["cuts"])


def minimax_shards(
    docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text", atoms: int = 65536
) -> DataFrame:
    """Deal documents into ``shards`` shards of near-equal bytes; equal texts stay together.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and
    slot, which numbers each shard's rows from 0 without gaps. A null text has no
    bytes and stays with the empty ones. When one group of equal texts is larger
    than an even share, its shard is as large as that group and the others share
    the rest. Repeated rows get a slot each, an empty table gives an empty
    result, and a table smaller than the number of shards leaves shards empty.
    Other columns are ignored.
    """
    bytes_of = F.coalesce(F.col(text), F.lit("")).cast("binary")
    sized = written(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(bytes_of) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(bytes_of).alias("text_crc32"),
            F.pmod(F.xxhash64(bytes_of), F.lit(atoms)).cast("int").alias("atom"),
        ),
        "shard-sizes",
    )
    cuts = shard_cuts(sized.groupBy("atom").agg(F.sum("size").alias("bytes")), shards)
    shard = sum((F.when(F.col("atom") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    # Slots are counted in cells that hold no more of a large group than of any other.
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_CELLS)).cast("int")
    placed = sized.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), cell.alias("cell"))
    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32"))
    return (
        placed.withColumn("within", within)
        .join(offsets, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"))
    )
