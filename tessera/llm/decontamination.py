"""Find benchmark passages in documents by winnowed fingerprints.

A window is ``WINDOW`` consecutive words of a benchmark item, or a whole shorter
item.  Every run of ``GRAM`` words in a window is hashed and the lowest hash is the
window's fingerprint.  Documents and benchmark meet on fingerprints; a hit is then
extended to the window's full length by the hash of all its words.  So each shared
run of at least ``WINDOW`` words is found, wherever it begins.

Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z
lower-cased.  NULL or wordless texts have no words and no hits, wordless items no
windows.  Repeated documents each keep their row; NULL item ids are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import cut_lineage

WINDOW = 10
GRAM = 5
MOST_BROADCAST_WINDOWS = 200_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_codes(text: Column) -> Column:
    """A 64-bit hash for each word of ``text``, in order."""
    def code(word: Column) -> Column:
        # lower() is faster but would also change letters beyond A-Z
        plain = F.length(word) == F.octet_length(word)
        return F.xxhash64(F.when(plain, F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER)))

    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), ""), code)


def _run(codes: str, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(codes, at + i) for i in range(length)])


def _fingerprint(codes: str, at: Column, length: int) -> Column:
    """The lowest hash of all runs of ``GRAM`` words (or all of a shorter window)."""
    gram = min(GRAM, length)
    grams = [_run(codes, at + i, gram) for i in range(length - gram + 1)]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(length, fingerprint, window, items): each distinct window and the ids of the items it occurs in.

    Items without an id count like others, but no list can name them.
    """
    coded = benchmark.select("item_id", word_codes(F.col("text")).alias("codes")) \
        .where(F.size("codes") > 0)
    found = None
    for length in range(1, WINDOW + 1):
        here = coded.where(F.size("codes") == length if length < WINDOW else F.size("codes") >= WINDOW)
        at = F.explode(F.sequence(F.lit(0), F.size("codes") - length))
        windows = here.select("item_id", "codes", at.alias("at")).select(
            "item_id", F.lit(length).alias("length"), _fingerprint("codes", F.col("at"), length).alias("fingerprint"),
            _run("codes", F.col("at"), length).alias("window"))
        found = windows if found is None else found.unionByName(windows)
    return found.groupBy("length", "fingerprint", "window").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, n_words, n_hit and item_ids (sorted) for each row of ``documents``.

    ``keys`` must tell the rows apart.  The benchmark's windows are broadcast if
    there are at most ``MOST_BROADCAST_WINDOWS``; more are joined by shuffle.
    """
    windows = cut_lineage(benchmark_windows(benchmark))
    lengths = {row["length"]: row["count"] for row in windows.groupBy("length").count().collect()}
    few = sum(lengths.values()) <= MOST_BROADCAST_WINDOWS
    coded = documents.select(*keys, word_codes(F.col("text")).alias("codes"))
    found = None
    for length in sorted(lengths) or [WINDOW]:
        # place -1 stands for the document itself, so that one without hits keeps a row
        first = -1 if found is None else 0
        last = F.greatest(F.size("codes") - length, F.lit(first))
        at = F.col("at")
        rows = (coded.select(*keys, "codes", F.explode(F.sequence(F.lit(first), last)).alias("at"))
                .where((at < 0) | (at + length <= F.size("codes")))
                .select(*keys, F.size("codes").alias("n_words"), "at",
                        F.when(at >= 0, _fingerprint("codes", at, length)).otherwise(F.xxhash64(*keys)).alias("fingerprint"),
                        F.when(at >= 0, _run("codes", at, length)).alias("window")))
        same = windows.where(F.col("length") == length).drop("length")
        hits = rows.join(F.broadcast(same) if few else same, ["fingerprint", "window"], "left") \
            .where(F.col("items").isNotNull() | (at < 0))
        hits = hits.select(*keys, "n_words", "items", F.when(at >= 0, F.sequence(at, at + length - 1)).alias("places"))
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy(*keys).agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage."""
    # all columns go into one, so none can clash with those added here
    marked = documents.select(F.struct(*documents.columns).alias("document"), F.xxhash64("doc_id", "text").alias("row"), "text")
    found = find_contamination(marked, benchmark, ["row"]).where("n_hit > 0").select("row")
    return marked.join(found, "row", "left_anti").select("document.*")


def check_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    # rows that repeat an id have no other name than their place in the scan
    found = find_contamination(documents.withColumn("_row", F.monotonically_increasing_id()), benchmark,
                               ["doc_id", "_row"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
