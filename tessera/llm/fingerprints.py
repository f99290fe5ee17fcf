"""SimHash document fingerprints, and the search for all that lie close together.

Each pair of neighbouring words is hashed to 64 bits, and every occurrence votes
on each bit; the majority makes the fingerprint, 16 hex digits.  Texts that share
most of their word pairs get fingerprints that differ in few bits.

To find all fingerprints within a radius r, the 64 bits are cut into 2r blocks.
Two fingerprints that differ in at most r bits agree in at least r whole blocks,
so a table for each choice of r blocks, keyed on those bits, brings them together.

A text without words has fingerprint 0.  NULL texts are empty.  Repeated rows each
keep a row, and NULL ids come before all others.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import cut_lineage

RADIUS = 3
_BITS = 64
_HALF = 32
_BOTH_HALVES = (1 << _HALF) | 1
_NARROWEST = 1024
_MOST_RANGES = 1 << 16


def add_fingerprints(texts: DataFrame, keys: list[str], text: str, fingerprint: str = "fingerprint") -> DataFrame:
    """One row per ``keys`` with the fingerprint of ``text`` as a long.

    ``keys`` must tell the rows apart.  The votes are summed where the text is
    read; only one row of 32 sums per text is shuffled.  Each sum holds the
    votes on two bits.
    """
    words = texts.select(*keys, F.array_remove(F.split(text, r"\s+"), "").alias("_words"))
    last = F.greatest(F.size("_words") - 2, F.lit(0))
    pairs = words.select(*keys, "_words", F.explode(F.sequence(F.lit(0), last)).alias("_at"))
    hashed = pairs.select(*keys, F.xxhash64(F.get("_words", F.col("_at")), F.get("_words", F.col("_at") + 1)).alias("_h"),
                          (F.size("_words") > 0).alias("_real"))
    sums = [F.sum(F.shiftrightunsigned("_h", bit).bitwiseAND(F.lit(_BOTH_HALVES))).alias(f"_v{bit}")
            for bit in range(_HALF)]
    votes = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max("_real").alias("_any"), *sums)
    bits = F.lit(0).cast("long")
    for bit in range(_HALF):
        low, high = F.col(f"_v{bit}").bitwiseAND(F.lit((1 << _HALF) - 1)), F.shiftright(f"_v{bit}", _HALF)
        for place, count in ((bit, low), (bit + _HALF, high)):
            one = F.when(count * 2 > F.col("_n"), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
            bits = bits.bitwiseOR(F.shiftleft(one, place))
    return votes.select(*keys, F.when(F.col("_any"), bits).otherwise(F.lit(0).cast("long")).alias(fingerprint))


def _hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0")).alias(fingerprint)


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine between two texts' word pairs from their fingerprints, 0 to 1; 1 if equal."""
    return F.greatest(F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / _BITS)), F.lit(0.0))


def close_pairs(fingerprints: DataFrame, column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in at most ``radius`` bits."""
    blocks = 2 * radius
    edges = [round(i * _BITS / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), radius):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        masks.append(F.lit(mask - (1 << 64) if mask >> 63 else mask))
    tables = (fingerprints.select(F.col(column).alias("f")).where("f IS NOT NULL").distinct()
              .select("f", F.posexplode(F.array(*masks)).alias("table", "mask"))
              .select("f", "table", F.col("f").bitwiseAND(F.col("mask")).alias("key")))
    left, right = tables.withColumnRenamed("f", "a"), tables.withColumnRenamed("f", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    return left.join(right, ["table", "key"]).where(close).select("a", "b").distinct()


def with_next_text(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text, _range, _place): each text beside that of the next higher id.

    After the last document comes the first.  Ids are cut into at most 65,536
    ranges.  The first document of each range is also sent to the range before,
    so each text is shuffled once and no window spans the table.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lowest, highest = texts.agg(F.min("doc_id"), F.max("doc_id")).first()
    lowest = 0 if lowest is None else lowest
    width = max(_NARROWEST, -(-((highest or lowest) - lowest + 1) // _MOST_RANGES))
    order = F.coalesce("doc_id", F.lit(lowest - 1))
    texts = texts.withColumn("_order", order).withColumn("_range", F.floor((order - lowest) / width).cast("long"))
    heads = texts.groupBy("_range").agg(F.min("_order").alias("_order"))
    around = Window.partitionBy(F.lit(0)).orderBy("_range")  # at most 65,537 rows
    final = Window.partitionBy(F.lit(0))
    heads = heads.select("_order", F.coalesce(F.lag("_range").over(around), F.max("_range").over(final)).alias("_before"))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.col("_before").alias("range"), F.lit(True).alias("guest"))
    sent = (texts.join(F.broadcast(heads), "_order", "left")
            .withColumn("_to", F.explode(F.when(F.col("_before").isNull(), F.array(own))
                                         .otherwise(F.array(own, before))))
            .select("doc_id", "text", "_order", F.col("_to")["range"].alias("_range"),
                    F.col("_to")["guest"].alias("_guest")))
    within = Window.partitionBy("_range").orderBy("_guest", "_order", "text")
    return (sent.withColumn("next_text", F.lead("text").over(within)).withColumn("_place", F.row_number().over(within))
            .where(~F.col("_guest")).select("doc_id", "text", "next_text", "_range", "_place"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter is replaced by the next one's start.

    ``near_edited`` and ``near_next`` are the likeness to that copy and to the next
    document.  ``close_fingerprints`` counts the other fingerprints within 3 bits.
    """
    length = F.length("text")
    swap = F.floor(length / 4)
    rows = with_next_text(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn(
        "edited", F.concat(F.substring(F.col("text"), F.lit(1), length - swap),
                           F.substring(F.col("next_text"), F.lit(1), swap)))
    facts = [F.col("doc_id"), length.cast("long").alias("n_chars"),
             F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
             F.xxhash64("text").alias("_hash"), F.xxhash64("next_text").alias("_next_hash")]
    versions = F.array(F.struct(F.lit(False).alias("edited"), F.col("text").alias("text")),
                       F.struct(F.lit(True).alias("edited"), F.col("edited").alias("text")))
    keys = ["_range", "_place", "doc_id", "n_chars", "edited_sha256", "_hash", "_next_hash", "_edited"]
    both = (rows.select("_range", "_place", *facts, F.explode(versions).alias("_version"))
            .select(*keys[:-1], F.col("_version")["edited"].alias("_edited"), F.col("_version")["text"].alias("_text")))
    made = cut_lineage(add_fingerprints(both, keys, "_text"))
    own = made.where(~F.col("_edited")).drop("_edited")
    edited = made.where("_edited").select("_range", "_place", F.col("fingerprint").alias("_edited_print"))
    # equal texts have equal fingerprints, so the next document's is found by its text's hash
    following = own.groupBy(F.col("_hash").alias("_next_hash")).agg(F.min("fingerprint").alias("_next_print"))
    close = (close_pairs(own).select(F.explode(F.array("a", "b")).alias("fingerprint")).groupBy("fingerprint")
             .agg(F.count(F.lit(1)).alias("close_fingerprints")))
    return (own.join(edited, ["_range", "_place"]).join(following, "_next_hash").join(close, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", _hex("fingerprint"),
                    _hex("_edited_print").alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("_edited_print")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("_next_print")).alias("near_next"),
                    F.coalesce("close_fingerprints", F.lit(0).cast("long")).alias("close_fingerprints")))
