"""Find benchmark passages in documents: a set join filtered by each passage's rarest shingle.

Every benchmark item is cut into windows of consecutive words.  A document
holds a window only if it holds all of the window's shingles, so the rarest of
them, counted over the documents, is a necessary one.  Only where that shingle
occurs, with room for the rest of the window around it, are the words
themselves compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.context import stored

#: Runs of anything but ASCII characters that are neither letters nor digits.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A table of shingles is sent to every executor only up to this many rows (about 100 MB).
BROADCAST_ROWS = 2_000_000


def words(text: Column) -> Column:
    """The text's words with A-Z in lower case; none for a null text."""
    # lower() would change other letters too, so only plain ASCII text takes that faster way.
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window_words: int) -> DataFrame:
    """(words, items): each distinct window of ``window_words`` words, with the ids of the items that hold it.

    A shorter item is one window; an item without words has none.
    """
    split = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window_words + 1, F.lit(1)))
    return (
        split.select("item", F.explode(F.transform(starts, lambda s: F.slice("w", s, window_words))).alias("words"))
        .groupBy("words").agg(F.collect_set("item").alias("items"))
    )


def shingles(w: Column, width: int) -> Column:
    """A hash for every run of ``width`` words, in order; at the end of the text the runs are cut short."""
    return F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]))


def shingle_positions(rows: DataFrame, w: Column, widths: list[int], *keep: str) -> DataFrame:
    """One row (kept columns, at, shingle) for each shingle of each of the widths."""
    hashed = [
        rows.select(*keep, F.posexplode(shingles(w, width)).alias("at", "shingle")) for width in widths
    ]
    result = hashed[0]
    for more in hashed[1:]:
        result = result.unionByName(more)
    return result


def benchmark_hits(
    documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window_words: int = 10,
) -> DataFrame:
    """(id, text_hash, n_words, n_hit, items) for every row of ``documents``.

    ``n_hit`` counts the words inside any occurrence of any window, each word
    once; ``items`` holds the ids, as sorted strings, of the items with such
    windows.  Null ids of items count as hits but are not listed.  Null and
    empty texts have no words.  Repeated rows come back as often as given.
    """
    windows = stored(
        benchmark_windows(items, item_id_col, item_text_col, window_words)
        .withColumn("window", F.xxhash64("words")), "benchmark-windows",
    )
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    widths = [r[0] for r in windows.select(width).distinct().collect()] or [SHINGLE_WORDS]
    # Shingles of the windows, without those cut short at a window's end.
    parts = stored(
        shingle_positions(windows.withColumn("width", width), F.col("words"), widths, "window", "words", "width")
        .filter(F.col("at") + F.col("width") <= F.size("words"))
        .select("window", "at", "shingle", F.size("words").alias("length")), "benchmark-shingles",
    )
    wanted = stored(parts.select("shingle").distinct(), "wanted-shingles")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    found = stored(
        shingle_positions(
            texts.withColumn("w", words(F.col("text"))).withColumn("n", F.size("w")), F.col("w"), widths, "id", "text_hash", "n"
        ).join(wanted, "shingle"),
        "shingles-found",
    )
    # The rarest shingle of each window must occur wherever the window does.
    often = found.groupBy("shingle").count()
    rarest = parts.join(often, "shingle").groupBy("window").agg(
        F.count("*").alias("present"), F.min(F.struct("count", "at", "shingle", "length")).alias("r")
    )
    complete = parts.groupBy("window").agg(F.count("*").alias("all"))
    prefixes = rarest.join(complete, "window").filter("present = all").select("window", "r.at", "r.shingle", "r.length")
    candidates = (
        found.withColumnRenamed("at", "seen_at").join(prefixes, "shingle")
        .withColumn("start", F.col("seen_at") - F.col("at"))
        .filter("start >= 0 and start + length <= n")
        .select("id", "text_hash", "start", "window").distinct()
        .join(windows, "window")
        .groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "words", "items")).alias("candidates"))
        .withColumnsRenamed({"id": "found_id", "text_hash": "found_hash"})
    )
    # Merged, since the candidates grow with the documents and the driver would have to build a broadcast table of them.
    joined = texts.join(
        candidates.hint("merge"), F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left"
    ).withColumn("w", words(F.col("text")))
    held = F.filter("candidates", lambda c: F.slice("w", c["start"] + 1, F.size(c["words"])) == c["words"])
    covered = F.array_distinct(F.flatten(F.transform("held", lambda c: F.sequence(c["start"], c["start"] + F.size(c["words"]) - 1))))
    listed = F.array_sort(F.array_distinct(F.flatten(F.transform("held", lambda c: c["items"]))))
    nothing = F.array().cast("array<string>")
    return joined.withColumn("held", held).select(
        "id", "text_hash", F.size("w").cast("long").alias("n_words"),
        F.when(F.col("held").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_hit"),
        F.coalesce(listed, nothing).alias("items"),
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``documents`` without the rows that hold a window of a benchmark item; takes the options of ``benchmark_hits``."""
    hits = benchmark_hits(documents, items, id_col, text_col, **options)
    leaked = hits.filter("n_hit > 0").select(F.col("id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    return rows.join(
        leaked, F.col("own_id").eqNullSafe(F.col("leaked_id")) & (F.col("own_hash") == F.col("leaked_hash")), "left_anti"
    ).select("row.*")
