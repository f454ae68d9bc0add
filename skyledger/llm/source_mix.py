"""Mixing the sources of a corpus to target weights.

The words of each source are packed, document after document, into blocks of a
fixed length. The mix is a row of output shards with a fixed number of slots. For
every shard it is drawn how many slots each source gets; a source's slots run
through a pseudorandom permutation of its blocks, from the start again once all are
used; and blocks meet their slots by index. Everything is built from DataFrame
functions, and all draws are hashes, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.expressions import let
from skyledger.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that are numbered together when documents are laid end to end.
BUCKET_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """source, source_no, rows, source_size and target (words) of every source.

    Sources take the weights in turn, in the order of their names, null last.
    Together the targets are ``share`` of all words. None exceeds ``max_repeats``
    times its source; what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
    number = (F.row_number().over(by_name) - 1).alias("source_no")
    sources = sources.select("*", number, (F.col("source_size") * max_repeats).alias("most"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")).cast("double")
    sources = sources.withColumn("weight", weight)
    # sources fill up in this order; ``level`` is the words per weight if all before are full
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything) * share
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = sources.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(reached * F.col("weight"), F.col("most").cast("double")))
    return levels.select("source", "source_no", "rows", "source_size", target.alias("target"))


def lay_out(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds source_no and ``start``, the place of the document's first word in its source.

    Documents lie in the order of a hash. Sums are taken within buckets of rows
    and then over the buckets, so that a large source is spread over many tasks.
    """
    order = F.xxhash64(F.lit("order"), "doc_id", "size")
    known = sources.select(F.col("source").alias("of"), "source_no", (F.floor(F.col("rows") / BUCKET_ROWS) + 1).alias("buckets"), "source_size", "target")
    placed = rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("place", order).withColumn("bucket", F.pmod("place", "buckets"))
    bucket_sizes = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_sizes.select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    start = (F.col("offset") + F.col("within")).alias("start")
    return within.join(offsets.hint("merge"), ["source_no", "bucket"]).select(*rows.columns, "source_no", "source_size", "target", start)


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on ``of`` alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / float(1 << 52)


def draw_slots(sources: DataFrame, block_words: int, shard_slots: int, max_repeats: int, seed: int) -> DataFrame:
    """source_no, block, pass, shard: the block in every slot of the mix.

    A shard gives each source the whole part of its expected slots; the slots
    left over are a multinomial draw by the fractions. So shares hold in every
    shard, and totals stay within a few slots of the targets.
    """
    blocks = F.ceil(F.col("source_size") / block_words).alias("blocks")
    # blocks of small sources are not full: so many of them hold the target
    known = sources.where("source_size > 0").select("source_no", blocks, (F.col("target") * blocks / F.col("source_size")).alias("slots"))
    shards = max(1, round((known.agg(F.sum("slots")).first()[0] or 0) / shard_slots))
    expected = F.col("slots") / shards
    known = known.select("source_no", "blocks", F.floor(expected).alias("whole"), (expected - F.floor(expected)).alias("left"))
    # each source wins the draws from ``low`` to ``high``, where the source before it ends
    by_number = Window.orderBy("source_no")
    known = known.withColumn("high", F.sum("left").over(by_number.rowsBetween(Window.unboundedPreceding, 0)))
    known = cut_lineage(known.withColumn("low", F.lag("high", 1, 0.0).over(by_number)), "source_slots")
    count, total = known.agg(F.count("*"), F.coalesce(F.max("high"), F.lit(0.0))).first()
    whole = known.where("whole > 0").select("source_no", "blocks", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"), F.col("whole").alias("slots"))
    counts = whole.unionByName(_won(known, shards, round(total), count, total, seed)).groupBy("source_no", "shard").agg(F.first("blocks").alias("blocks"), F.sum("slots").alias("slots"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("slots").over(earlier), F.lit(0))
    # a few rows become all slots of the mix: dealt out first, or one task would write them all
    counts = counts.withColumn("first", first).where("slots > 0").repartition(shards, "shard")
    turns = counts.select("shard", "source_no", "blocks", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("slots") - 1)).alias("turn"))
    # a source drawn beyond its most repeats leaves those few slots empty
    turns = turns.withColumn("pass", F.floor(F.col("turn") / F.col("blocks"))).where(F.col("pass") < max_repeats)
    return turns.select("source_no", _permuted(F.col("turn") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), F.col("pass")).alias("block"), "pass", "shard")


def _won(known: DataFrame, shards: int, draws: int, count: int, total: float, seed: int) -> DataFrame:
    """source_no, blocks, shard and slots (always 1) for each of the ``draws`` of every shard.

    Draws meet the sources in as many buckets of equal width as there are sources,
    so that a draw is compared with two of them on average.
    """
    bucket = lambda at: F.floor(at / (total or 1.0) * count)
    ranges = known.where("high > low").withColumn("bucket", F.explode(F.sequence(bucket(F.col("low")), bucket(F.col("high")))))
    index = F.col("id")
    drawn = known.sparkSession.range(shards * draws).select(F.floor(index / max(draws, 1)).alias("shard"), (index % max(draws, 1) + 1).cast("int").alias("k"))
    drawn = drawn.select("shard", (_chance(F.lit(seed), F.col("shard"), F.col("k")) * total).alias("at")).withColumn("bucket", bucket(F.col("at")))
    return drawn.join(ranges, "bucket").where("at >= low and at < high").select("source_no", "blocks", "shard", F.lit(1).cast("long").alias("slots"))


def _permuted(index: Column, n: Column, *of: Column) -> Column:
    """A permutation of 0 to n - 1 that depends on ``of``.

    Two rounds of adding, to the low part of the index, a hash of the high part
    and the other way round: each can be undone, so no index is lost. The
    index is split into rows of ``side`` numbers; what lies beyond the last full
    row is turned round with the rest by a final rotation.
    """
    side = F.greatest(F.floor(F.sqrt(n.cast("double"))), F.lit(1)).cast("long")
    square = side * side
    high, low = F.floor(index / side).cast("long"), index % side
    low = F.pmod(low + F.xxhash64(F.lit("low"), high, *of) % side, side)
    high = F.pmod(high + F.xxhash64(F.lit("high"), low, *of) % side, side)
    low = F.pmod(low + F.xxhash64(F.lit("again"), high, *of) % side, side)
    inner = F.when(index < square, high * side + low).otherwise(index)
    return F.pmod(inner + F.xxhash64(F.lit("turn"), *of) % n, n)


def _taken(placed: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """source_no, start, pass, from, to: the words of each document that each slot takes."""
    end = F.col("start") + F.col("size")
    spanned = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    pieces = placed.where("size > 0").select("source_no", "start", "size", F.explode(spanned).alias("block"))
    begin = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    until = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    # slots grow with the corpus, though they are estimated as few: never broadcast them
    return pieces.join(slots.hint("merge"), ["source_no", "block"]).select("source_no", "start", "pass", begin.alias("from"), until.alias("to"))


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str, *others: Column) -> DataFrame:
    words = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).cast("string").alias("source"), words.alias("size"), *others)


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 64,
    shard_slots: int = 65_536,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How much of every row the mix takes.

    Returns for each input row: doc_id, size (words; null texts have none),
    source_size, target (words that the mix should take from its source) and
    taken (words it takes, repeats counted; at most ``max_repeats`` times the
    size). A null source is a source of its own. Repeated rows count each; an
    empty table gives an empty result. Other columns are not read.
    """
    rows = cut_lineage(_sized(docs, id_column, text_column, source_column), "sizes")
    sources = cut_lineage(source_targets(rows, weights, share, max_repeats), "sources")
    placed = cut_lineage(lay_out(rows, sources), "places")
    taken = _taken(placed, draw_slots(sources, block_words, shard_slots, max_repeats, seed), block_words)
    sums = taken.groupBy("source_no", "start").agg(F.sum(F.col("to") - F.col("from")).alias("words"))
    own = F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).cast("long")
    return placed.join(sums.hint("merge"), ["source_no", "start"], "left").select("doc_id", "size", "source_size", "target", own.alias("taken"))


def mixed_texts(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 64,
    shard_slots: int = 65_536,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: the rows of ``docs`` with the part of the text that is taken.

    A document has a row for each pass over its source in which any of its words
    are taken. Words keep the white space after them. Other columns stay as
    they are. Texts without words are in no block, and so not in the mix.
    """
    row = F.struct(*(F.col(c) for c in docs.columns)).alias("row")
    rows = _sized(docs, id_column, text_column, source_column, row)
    sources = cut_lineage(source_targets(_sized(docs, id_column, text_column, source_column), weights, share, max_repeats), "sources")
    placed = cut_lineage(lay_out(rows, sources), "places")
    taken = _taken(placed, draw_slots(sources, block_words, shard_slots, max_repeats, seed), block_words)
    parts = taken.groupBy("source_no", "start", "pass").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("parts"), F.sum(F.col("to") - F.col("from")).alias("words"))
    words = F.regexp_extract_all(F.col(f"row.{text_column}"), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = lambda w, p: F.slice(w, (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int"))
    cut = let(words, lambda w: F.array_join(F.flatten(F.transform("parts", lambda p: part(w, p))), ""))
    text = F.when(F.col("words") == F.col("size"), F.col(f"row.{text_column}")).otherwise(cut)
    mixed = placed.where("size > 0").join(parts.hint("merge"), ["source_no", "start"])
    return mixed.select(*(text.alias(c) if c == text_column else F.col(f"row.`{c}`").alias(c) for c in docs.columns))
