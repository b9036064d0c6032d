"""Document fingerprints: 64-bit SimHash, with every near fingerprint found by block tables.

Each distinct word of a text votes on every bit of the fingerprint with its hash, by as
much as the word is long, since long words tell more about a text than short ones.  Texts
that share most of their words so differ in few bits; unrelated ones differ in about half.

Two fingerprints within ``RADIUS`` bits agree in at least ``BLOCKS - RADIUS`` of their
blocks of bits.  For every choice of so many blocks there is a table sorted by them, and
any two near fingerprints are in one bucket of some table.  Equal fingerprints enter the
tables once, so exact copies cost nothing.

Defined results for odd input: a text that is NULL, empty or without words has the
fingerprint 0; rows equal in all naming columns and in text give one row; an empty table
gives an empty result.  Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.components import connected_components
from vigil.session import shared_root

BITS = 64
BLOCKS = 6
RADIUS = 3
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def fingerprint_texts(rows: DataFrame, by: Sequence[str], text: str = "text") -> DataFrame:
    """The columns ``by``, which name a row, and the ``fingerprint`` of its ``text`` as a 64-bit integer."""
    words = F.explode_outer(F.array_distinct(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)))
    # The hash of the text keeps rows apart that share a name.
    named = rows.select(*by, F.xxhash64(text).alias("_text"), words.alias("_word"))
    votes = named.select(*by, "_text", F.char_length("_word").cast("long").alias("_weight"), F.xxhash64("_word").alias("_hash"))
    ones = [F.sum(F.shiftrightunsigned("_hash", k).bitwiseAND(F.lit(1)) * F.col("_weight")).alias(f"_{k}") for k in range(BITS)]
    counted = votes.groupBy(*by, "_text").agg(F.sum("_weight").alias("_all"), *ones)
    bits = [F.shiftleft((2 * F.col(f"_{k}") > F.col("_all")).cast("long"), k) for k in range(BITS)]
    return counted.select(*by, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def likeness(a: str, b: str) -> Column:
    """The share of bits that two fingerprints have in common: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def _bucket_keys(radius: int) -> Column:
    """One key per table: its number and the bits of its blocks."""
    cuts = [k * BITS // BLOCKS for k in range(BLOCKS + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    chosen = [sum(blocks) for blocks in combinations(masks, BLOCKS - radius)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in chosen]
    return F.array(*(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask))) for number, mask in enumerate(signed)))


def near_fingerprint_classes(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint, class_id``: the smallest ``doc_id`` reachable over fingerprints within ``radius`` bits.

    In every bucket neighbours in sorted order are linked first.  Only fingerprints that
    are then still apart from the bucket's leading class are compared with all of it, so
    a large group of near copies forms no pairs among itself, and no link is lost.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    shared_root(fingerprints.sparkSession)
    known = fingerprints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    keyed = known.select("*", F.explode(_bucket_keys(radius)).alias("bucket"))
    order = Window.partitionBy("bucket").orderBy("fingerprint")
    row = F.struct("doc_id", "fingerprint")
    shared = (
        keyed.select("bucket", row.alias("own"), F.lag(row).over(order).alias("before"), F.lead("doc_id").over(order).alias("after"))
        .where("before IS NOT NULL OR after IS NOT NULL").drop("after").checkpoint()
    )
    links = shared.where(differing_bits("own.fingerprint", "before.fingerprint") <= radius).select(F.col("own.doc_id").alias("a"), F.col("before.doc_id").alias("b"))
    itself = shared.select(F.col("own.doc_id").alias("a"), F.col("own.doc_id").alias("b"))
    classes = connected_components(links.union(itself)).checkpoint()

    placed = shared.select("bucket", "own", F.col("own.doc_id").alias("node")).join(classes, "node").select("bucket", "own", "component")
    leading = placed.groupBy("bucket").agg(F.min("component").alias("leader"), F.max("component").alias("last")).where("leader < last")
    mixed = placed.join(leading.select("bucket", "leader"), "bucket").checkpoint()
    apart = mixed.where("component != leader").select("bucket", F.col("own").alias("other"), F.col("component").alias("another"))
    more = mixed.join(apart, "bucket").where((F.col("component") != F.col("another")) & (differing_bits("own.fingerprint", "other.fingerprint") <= radius))
    linked = connected_components(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
        more.select("component", "another")
    ))
    named = known.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return named.select("fingerprint", F.coalesce("component", "doc_id").alias("class_id"))
