"""Mix sources to target weights in fixed-length blocks, as DataFrame operations only.

1. Each source's documents are laid end to end and cut into blocks of
   ``BLOCK_WORDS`` words.
2. Every output shard draws its slots' sources from a multinomial with the
   targets' shares. Draws beyond a source's target go to sources still short
   of theirs, so the totals meet the targets to the word.
3. A source's slots are numbered over all shards. A pseudorandom permutation
   of its block numbers, new for each pass over the source, turns a slot's
   number into a block's, and slots and blocks are joined by that number.

One row per source is held on the driver: sources are the components of the
mixture, not something that grows with the documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premises.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 256
SHARD_SLOTS = 8192
# Slots one task works out: their counts are too small for Spark to spread by size.
TASK_SLOTS = 1 << 15
SEED = 17
# Rounds of the swap-or-not shuffle (Hoang, Morris and Rogaway).
ROUNDS = 24


@dataclass(frozen=True)
class SourcePlan:
    """What the mix takes of one source."""

    source: str | None
    size: int
    target: float

    @property
    def blocks(self) -> int:
        return math.ceil(self.size / BLOCK_WORDS)

    @property
    def passes(self) -> int:
        """Whole passes over the source."""
        return round(self.target) // self.size if self.size else 0

    @property
    def rest(self) -> int:
        """Words of the last, partial pass."""
        return round(self.target) % self.size if self.size else 0

    @property
    def slots(self) -> int:
        return self.passes * self.blocks + math.ceil(self.rest / BLOCK_WORDS)


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_PASSES) -> list[float]:
    """Words to take of each source.

    They share ``share`` times all words by weight; a source gives at most
    ``most`` times its size, and what it can't give is shared anew among the others.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    result = [0.0] * len(sizes)
    left, total = set(range(len(sizes))), share * sum(sizes)
    while left:
        unit = (total - sum(result)) / sum(weight[i] for i in left)
        full = {i for i in left if weight[i] * unit > most * sizes[i]}
        for i in full or left:
            result[i] = float(most * sizes[i]) if full else weight[i] * unit
        left = left - full if full else set()
    return result


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size-1 applied to ``index``.

    Each round pairs every number with a partner and swaps the two or not.
    """

    def step(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - x, size)
        swap = F.xxhash64(*key, turn, F.greatest(x, partner)) % 2 == 0
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, step)


def _table(values: list, kind: str = "long") -> Column:
    """A per-source lookup array."""
    return F.array(*(F.lit(v).cast(kind) for v in values))


def _owner(bounds: list[int], value: Column) -> Column:
    """Which source's stretch of 0 .. bounds[-1] a number lies in."""
    return F.size(F.filter(_table(bounds), lambda b: b <= value))


def _sized(docs: DataFrame) -> DataFrame:
    """Row number, id, source and size in words; a NULL text has none."""
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )


def _plan(sized: DataFrame) -> list[SourcePlan]:
    """Targets by source, in code point order with NULL last."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    return [SourcePlan(r["source"], r["size"], t) for r, t in zip(totals, targets([r["size"] for r in totals]))]


def _numbered(sized: DataFrame, plan: list[SourcePlan]) -> DataFrame:
    """Add ``s``, the source's place in the plan."""
    places = sized.sparkSession.createDataFrame([(p.source, i) for i, p in enumerate(plan)], "name string, s int")
    # One row per source, as bounded as the plan itself.
    return sized.join(F.broadcast(places), F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _pieces(numbered: DataFrame) -> DataFrame:
    """Which words of which document each block holds.

    Documents are laid end to end by a two-level running sum: over about
    sqrt(n) buckets of a source, then within each, so no task sees a whole source.
    """
    buckets = max(1, math.isqrt(numbered.count()))
    spread = numbered.where("size > 0").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    starts = (
        spread.groupBy("s", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.sum("words").over(Window.partitionBy("s").orderBy("bucket")) - F.col("words"))
        .drop("words")
    )
    within = F.sum("size").over(Window.partitionBy("s", "bucket").orderBy("doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1))
    begin, length = F.col("start") + F.coalesce(F.col("before"), F.lit(0)), F.lit(BLOCK_WORDS)
    placed = spread.withColumn("before", within).join(starts, ["s", "bucket"]).withColumn("begin", begin)
    blocks = F.sequence(F.floor(F.col("begin") / length), F.floor((F.col("begin") + F.col("size") - 1) / length))
    cut = placed.select("s", "row", "doc_id", "begin", (F.col("begin") + F.col("size")).alias("end"), F.explode(blocks).alias("block"))
    first = F.greatest(F.col("begin"), F.col("block") * length)
    return cut.select(
        "s",
        "block",
        "row",
        "doc_id",
        (first - F.col("block") * length).alias("at"),
        (first - F.col("begin")).alias("first_word"),
        (F.least(F.col("end"), (F.col("block") + 1) * length) - first).alias("words"),
    )


def _slots(spark, plan: list[SourcePlan]) -> DataFrame:
    """Every output slot: shard, place in it, source, block and words to take of the block."""
    bounds = list(accumulate(p.slots for p in plan))
    draw = F.pmod(F.xxhash64(F.lit(SEED), F.col("id")), F.lit(max(1, bounds[-1])))
    shards = spark.range(bounds[-1]).select(F.floor(F.col("id") / SHARD_SLOTS).alias("shard"), _owner(bounds, draw).alias("s"))
    counts = shards.groupBy("shard", "s").count()
    drawn = {r["s"]: r["n"] for r in counts.groupBy("s").agg(F.sum("count").alias("n")).collect()}
    over = [max(0, drawn.get(i, 0) - p.slots) for i, p in enumerate(plan)]
    short = [max(0, p.slots - drawn.get(i, 0)) for i, p in enumerate(plan)]
    over_before, short_bounds = [0, *accumulate(over)], list(accumulate(short))

    across = Window.partitionBy("s").orderBy("shard")
    in_shard = Window.partitionBy("shard").orderBy("s")
    placed = counts.select(
        "shard",
        "s",
        "count",
        (F.sum("count").over(across) - F.col("count")).alias("before"),
        (F.sum("count").over(in_shard) - F.col("count")).alias("slot_before"),
    )
    placed = placed.repartition(math.ceil(bounds[-1] / TASK_SLOTS) or 1, "shard", "s")
    each = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("i"))
    numbered = each.select("shard", (F.col("slot_before") + F.col("i")).alias("slot"), "s", (F.col("before") + F.col("i")).alias("k"))
    # A draw beyond the target: its place among all such draws names the source that gets it.
    quota = _table([p.slots for p in plan])
    extra = F.when(F.col("k") >= quota[F.col("s")], _table(over_before)[F.col("s")] + F.col("k") - quota[F.col("s")])
    taker = _owner(short_bounds, F.col("extra"))
    given = _table([drawn.get(i, 0) - b + n for i, (b, n) in enumerate(zip(short_bounds, short))])
    settled = numbered.withColumn("extra", extra).select(
        "shard",
        "slot",
        F.when(F.col("extra").isNull(), F.col("s")).otherwise(taker).alias("s"),
        F.when(F.col("extra").isNull(), F.col("k")).otherwise(given[taker] + F.col("extra")).alias("k"),
    )

    blocks = _table([max(1, p.blocks) for p in plan])[F.col("s")]
    whole = _table([p.size // BLOCK_WORDS for p in plan])[F.col("s")]
    turned = settled.select("shard", "slot", "s", F.floor(F.col("k") / blocks).alias("turn"), (F.col("k") % blocks).alias("j"), whole.alias("whole"))
    last = F.col("turn") >= _table([p.passes for p in plan])[F.col("s")]
    rest = _table([p.rest for p in plan])[F.col("s")] - F.col("j") * BLOCK_WORDS
    # The source's last, shorter block keeps its place at the end of every pass.
    block = F.when(F.col("j") < F.col("whole"), permuted(F.col("j"), F.col("whole"), F.lit(SEED), F.col("s"), F.col("turn"))).otherwise(F.col("j"))
    return turned.select("shard", "slot", "s", block.alias("block"), F.when(last, F.least(F.lit(BLOCK_WORDS), rest)).otherwise(BLOCK_WORDS).alias("take"))


def _mixed(numbered: DataFrame, plan: list[SourcePlan]) -> DataFrame:
    """Every piece of a document in the mix: where it stands and which words it holds."""
    # Slots come from a few counts, whose size would have Spark broadcast them all.
    slots = _slots(numbered.sparkSession, plan).hint("merge")
    joined = slots.join(_pieces(numbered), ["s", "block"]).where(F.col("at") < F.col("take"))
    words = F.least(F.col("words"), F.col("take") - F.col("at"))
    return joined.select("shard", "slot", "at", "row", "doc_id", "first_word", words.alias("words"))


def words_taken(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, source, size, source_size, target, taken``.

    ``taken`` counts the row's words in the mix, repeats included; it never
    exceeds MOST_PASSES times ``size``. Rows without words take no part; rows
    without a source form one of their own; rows that repeat an id count
    separately. An empty table gives an empty result.
    """
    sized = stored(_sized(docs), "sizes")
    plan = _plan(sized)
    if not plan:
        return sized.select("doc_id", "source", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("taken"))
    numbered = _numbered(sized, plan)
    taken = _mixed(numbered, plan).groupBy("row").agg(F.sum("words").alias("taken"))
    return numbered.join(taken, "row", "left").select(
        "doc_id",
        "source",
        "size",
        _table([p.size for p in plan])[F.col("s")].alias("source_size"),
        _table([p.target for p in plan], "double")[F.col("s")].alias("target"),
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
    )


def mixed_text(docs: DataFrame) -> DataFrame:
    """The mix itself: ``shard, slot, at, doc_id, source, text``.

    A slot's pieces, ordered by ``at``, are its block of words. Words are
    joined by single spaces.
    """
    kept = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), "mixed-docs")
    sized = kept.select("row", F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "sizes")
    plan = _plan(sized)
    if not plan:
        return kept.select(*(F.lit(0).cast("long").alias(c) for c in ("shard", "slot", "at")), "doc_id", "source", "text")
    # A document's places in the mix are at most twice its blocks.
    places = _mixed(_numbered(sized, plan), plan).groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "at", "first_word", "words")).alias("places"))
    words = F.split(F.regexp_replace("text", rf"^{SPACE}", ""), SPACE)

    def cut(all_words: Column) -> Column:
        return F.transform(
            "places",
            lambda p: F.struct(p["shard"], p["slot"], p["at"], F.array_join(F.slice(all_words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), " ").alias("text")),
        )

    pieces = kept.join(places, "row").select("doc_id", "source", F.explode(F.transform(F.array(words), cut)[0]).alias("piece"))
    return pieces.select("piece.shard", "piece.slot", "piece.at", "doc_id", "source", "piece.text")
