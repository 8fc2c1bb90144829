"""Text quality rules whose limits follow the documents themselves.

Fixed cutoffs fail when a corpus mixes languages and sources: a table of
prices is full of symbols, a forum repeats its signatures.  Here every
language and source has quantile sketches of a few shares (symbols, capitals,
repeated lines, repeated passages).  Sketches merge, so groups with few
documents borrow the limits of their language, and small languages those of
the whole corpus.  A document is dropped if one share lies far above what is
usual in its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.store import stored, table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Shares with a limit, and how far above the usual range a document may lie at least.
SHARES = {"symbol_share": 0.08, "capital_share": 0.25, "repeat_line_share": 0.25, "repeat_word_share": 0.2}

#: Fewest documents whose quantiles set a limit of their own.
FEWEST = 200


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more, given the hash of every window in order."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def start(rows: Column) -> Column:
        twin = F.transform(
            rows,
            lambda x, k: F.when(
                (x["h"] == F.get(rows, k - 1)["h"]) | (x["h"] == F.get(rows, k + 1)["h"]), x["i"]
            ),
        )
        return F.sort_array(F.filter(twin, lambda i: i.isNotNull()))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    # A one-element array binds each intermediate array to a name, so it is computed once.
    starts = F.transform(F.array(ordered), start)
    return F.transform(starts, covered)[0]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, characters, symbols and repetitions of every whole text.

    Words are runs of characters other than ASCII white space.  A null text
    counts as empty.  ``n_dup_lines`` counts lines with a word that equal an
    earlier line; ``n_repeat_words`` counts words inside windows of 8 words
    that occur at least twice in the text, the first occurrence included.
    """
    nth = [lambda hashes, i, k=k: F.get(hashes, i + k) for k in range(WINDOW)]
    return (
        docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
        .withColumn("_words", F.filter(F.split("_text", SPACE), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            }
        )
        .withColumn(
            "_windows",
            F.when(
                F.col("n_words") >= WINDOW,
                F.transform(
                    F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
                    lambda i: F.xxhash64(*[at(F.col("_hashes"), i) for at in nth]),
                ),
            ).otherwise(F.array().cast("array<bigint>")),
        )
        .withColumn(
            "n_repeat_words",
            F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _repeated_words(F.col("_windows"))).otherwise(F.lit(0).cast("long")),
        )
        .drop("_text", "_words", "_lines", "_hashes", "_windows")
    )


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def limits(measured: DataFrame) -> DataFrame:
    """The limit of every share for each language and source.

    The limit is the third quartile plus three times the distance between
    median and third quartile, or plus the least distance in ``SHARES``.
    Groups under ``FEWEST`` documents take the limit of their language, and
    languages under it that of all documents.
    """

    def above(prefix: str, name: str) -> Column:
        q = F.expr(f"kll_sketch_get_quantile_double({prefix}_{name}, array(0.5D, 0.75D))")
        return q[1] + F.greatest(F.lit(SHARES[name]), 3 * (q[1] - q[0]))

    def merged(sketches: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("own_rows").alias(f"{prefix}_rows"),
            *[F.expr(f"kll_merge_agg_double(own_{s})").alias(f"{prefix}_{s}") for s in SHARES],
        )

    own = stored(
        measured.groupBy("lang", "source").agg(
            F.count(F.lit(1)).alias("own_rows"), *[F.expr(f"kll_sketch_agg_double({s})").alias(f"own_{s}") for s in SHARES]
        ),
        "quality-sketches",
    )
    by_lang = merged(own, ["lang"], "lang").withColumnRenamed("lang", "_lang")
    overall = merged(own.withColumn("_all", F.lit(1)), ["_all"], "all")
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).withColumn("_all", F.lit(1)).join(overall, "_all")
    return joined.select(
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        *[
            F.when(F.col("own_rows") >= FEWEST, above("own", s))
            .when(F.col("lang_rows") >= FEWEST, above("lang", s))
            .otherwise(above("all", s))
            .alias(f"max_{s}")
            for s in SHARES
        ],
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of each document of ``(doc_id, text, lang, source)``.

    ``base_failed`` marks texts under 20 words or with over 30 % repeated
    words.  ``kept`` is false for those, and for documents above a limit of
    their language and source.  Null languages and sources form groups too.
    """
    measured = stored(
        measure(docs.select("doc_id", "text", "lang", "source"))
        .drop("text")
        .withColumn("symbol_share", _share("n_symbols", "word_chars"))
        .withColumn("capital_share", _share("n_capitals", "word_chars"))
        .withColumn("repeat_line_share", _share("n_dup_lines", "n_lines"))
        .withColumn("repeat_word_share", _share("n_repeat_words", "n_words"))
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))),
        "quality-counts",
    )
    usual = F.lit(True)
    for s in SHARES:
        usual = usual & (F.col(s) <= F.col(f"max_{s}"))
    return (
        measured.join(
            limits(measured.where(~F.col("base_failed"))),
            F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")),
            "left",
        )
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
        .drop("_lang", "_source")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with the columns they came with.

    Documents are told apart by ``doc_id``; rows with a null id stay.
    """
    bad = judge_quality(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    return judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
