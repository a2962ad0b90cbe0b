"""SimHash fingerprints of documents in plain DataFrame operations, and a search by bit distance."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
SPACE = r"[\x20\x09-\x0D]+"
# Words of one vote; with weights up to 15 a vote's sums stay below 2^15.
VOTE_WORDS = 2048
LANES = 16
LANE_MASK = 0x0001_0001_0001_0001
WIDE_MASK = 0x0000_FFFF_0000_FFFF


def term_weight(term: Column) -> Column:
    """From 1 for words up to three letters to 15: short words say little about a text."""
    return F.least(F.lit(15), F.greatest(F.lit(1), 4 * (F.length(term) - 3))).cast("long")


def simhash(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys, fingerprint`` of each row: the signs of 64 sums of weighted word-hash bits.

    ``keys`` must tell rows apart. A null text and one without words give zero.

    Votes are counted four bits to an integer, so 16 sums hold all 64. A row's words lie in one
    task, where they are summed before anything is shuffled.
    """
    words = texts.select(*keys, F.posexplode(F.split(F.coalesce(F.col(text_col), F.lit("")), SPACE)).alias("at", "term"))
    weight = F.when(F.col("term") == "", F.lit(0).cast("long")).otherwise(term_weight(F.col("term")))
    hashed = words.select(*keys, F.expr(f"at div {VOTE_WORDS}").alias("vote"),
                          F.xxhash64("term").alias("h"), weight.alias("w"))
    mask = F.lit(LANE_MASK).cast("long")
    votes = hashed.groupBy(*keys, "vote").agg(F.sum("w").alias("total"), *[
        F.sum(F.shiftrightunsigned("h", k).bitwiseAND(mask) * F.col("w")).alias(f"lane{k}") for k in range(LANES)])
    wide = F.lit(WIDE_MASK).cast("long")
    sums = votes.groupBy(*keys).agg(F.sum("total").alias("total"), *[
        F.sum(F.shiftrightunsigned(f"lane{k}", 16 * odd).bitwiseAND(wide)).alias(f"wide{k}_{odd}")
        for k in range(LANES) for odd in (0, 1)])
    bits = None
    for bit in range(BITS):
        field, lane = divmod(bit, LANES)
        ones = F.shiftrightunsigned(f"wide{lane}_{field % 2}", 32 * (field // 2)).bitwiseAND(F.lit(0xFFFF_FFFF).cast("long"))
        one = F.lit((1 << bit) - (1 << 64 if bit == 63 else 0)).cast("long")
        part = F.when(2 * ones > F.col("total"), one).otherwise(F.lit(0).cast("long"))
        bits = part if bits is None else bits.bitwiseOR(part)
    return sums.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The estimated cosine of two texts' word weights, from 0 to 1: the angle is the share of
    differing bits of a half turn."""
    turn = F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.cos(turn * F.pi())))


def as_hex(fingerprint: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_within(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """All fingerprints within ``radius`` bits of each query.

    Both tables have a 64-bit column ``fingerprint``, whose distinct values are used. Returns
    ``query, fingerprint, distance``; null fingerprints match nothing.

    The bits form ``blocks`` blocks (``radius + 2`` by default). Fingerprints within the radius agree
    on ``blocks - radius`` of them, so there is one table for each choice of that many blocks, in which
    these come first and are looked up by equality. A pair that agrees in several tables is taken
    from the first.
    """
    blocks = radius + 2 if blocks is None else blocks
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, blocks - radius)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])

    def tables(of: DataFrame, name: str) -> DataFrame:
        return (of.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
                .select(name, F.posexplode(signed).alias("table", "mask"))
                .select(name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("lead")))

    differ = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.array_position(F.transform(signed, lambda m: differ.bitwiseAND(m) == 0), True) - 1
    return (tables(queries, "query").join(tables(prints, "fingerprint"), ["table", "lead"])
            .where((F.bit_count(differ) <= radius) & (first == F.col("table")))
            .select("query", "fingerprint", F.bit_count(differ).alias("distance")))


def in_id_ranges(docs: DataFrame, id_col: str, text_col: str, ranges: int) -> DataFrame:
    """Deal rows out to ranges of ids, each with the row that follows it, for comparing neighbours.

    Returns ``range, place, id, text, borrowed``: ``place`` counts a range's rows in ascending order
    of id (equal ids by text, null ids last), and the last row of a range is borrowed from the next
    range, or for the last range from the first. ``ranges`` only sets how fine the work is divided.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(ranges)], 10 * ranges), F.min("id")).first()
    starts = sorted({*(cuts[0] or []), *([cuts[1]] if cuts[0] else [])})
    if not starts:
        starts = [0]
    step = max(1, int(len(starts) ** 0.5))
    kind = rows.schema["id"].dataType
    bounds, coarse = (F.array(*[F.lit(x).cast(kind) for x in some]) for some in (starts, starts[::step]))
    not_above = lambda some: F.size(F.filter(some, lambda b: b <= F.col("id")))
    group = (not_above(coarse) - 1) * step
    own = F.when(F.col("id").isNull(), len(starts) - 1).otherwise(
        group + not_above(F.slice(bounds, group + 1, step)) - 1)
    opens = F.col("id") == F.element_at(bounds, F.col("own") + 1)
    before = F.when(F.col("own") == 0, len(starts) - 1).otherwise(F.col("own") - 1)
    spread = rows.withColumn("own", own).select(
        "id", "text", F.explode(F.array_compact(F.array(
            F.struct(F.col("own").alias("range"), F.lit(False).alias("borrowed")),
            F.when(opens, F.struct(before.alias("range"), F.lit(True).alias("borrowed")))))).alias("to"))
    in_range = Window.partitionBy("range").orderBy("borrowed", F.col("id").asc_nulls_last(), "text")
    return (spread.select("id", "text", "to.range", "to.borrowed")
            .withColumn("place", F.row_number().over(in_range))
            .withColumn("next_text", F.lead("text").over(in_range)))


def compare_with_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            ranges: int | None = None) -> DataFrame:
    """Fingerprint every document, an edited form of it, and the document that follows.

    In the edited text the last half of the characters gives way to as many from the start of the
    next document in ascending order of id; after the last comes the first. This measures how
    fingerprints react to a known change.

    Returns for each row: id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``
    (hexadecimal), ``near_edited`` and ``near_next`` (``likeness``). Null texts are empty. Rows with
    equal ids are ordered by text, those with a null id come last. Other columns are ignored.
    """
    session = docs.sparkSession
    ranges = ranges or 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    text = docs.withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    rows = in_id_ranges(text, id_col, text_col, ranges)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    both = (rows.withColumn("edited", F.when(~F.col("borrowed"), edited))
            .select("range", "place", "id", "borrowed", F.length("text").alias("n_chars"),
                    F.unhex(F.sha2("edited", 256)).alias("digest"),
                    F.posexplode(F.array("text", "edited")).alias("form", "words"))
            .where(F.col("words").isNotNull()))
    keys = ["range", "place", "form", "id", "borrowed", "n_chars", "digest"]
    in_order = Window.partitionBy("range").orderBy("place", "form")
    prints = (simhash(both, keys, "words")
              .withColumn("edited", F.lead("fingerprint").over(in_order))
              .withColumn("next", F.lead("fingerprint", 2).over(in_order))
              .where((F.col("form") == 0) & ~F.col("borrowed")))
    return prints.select(
        F.col("id").alias(id_col), F.col("n_chars").cast("long").alias("n_chars"),
        F.lower(F.hex("digest")).alias("edited_sha256"), as_hex("fingerprint").alias("fingerprint"),
        as_hex("edited").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))
