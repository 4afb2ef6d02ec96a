"""Quality rules whose limits follow the data.

Fixed cutoffs that suit one source reject half of another.  Here every (language, source)
group sets its own limits from quantile sketches of each measure, and a document is kept
while each measure stays near the middle half of its group.  The fewer documents a group
has, the less is known of its quartiles, so they are moved outwards by their standard
error; a group is never judged by documents of another.

Null languages and sources form groups of their own.  A document with fewer than 20
words, or with over 30 per cent of its words in repeated 8-word windows, always fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.llm.staging import stage
from lineforge.llm.text_stats import let, with_text_stats

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# How many spreads a measure may lie beyond the quartiles.
SPREADS = 6.0

# Each measure, and the least spread assumed for it where a group hardly varies.
MEASURES = {
    "word_length": 0.25,
    "symbol_share": 0.005,
    "mark_share": 0.01,
    "dup_line_share": 0.08,
    "repeat_share": 0.05,
}


def measures() -> dict[str, Column]:
    """The rated measures over the columns of ``with_text_stats``."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def quantile(sketch: str, rank: Column) -> Column:
    """The quantile of a rank from 0 to 1 that differs by row, between those of whole percents."""
    percents = F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(i / 100) for i in range(101)]))
    place = F.least(F.greatest(rank, F.lit(0.0)), F.lit(1.0)) * 100
    return let(F.struct(percents.alias("values"), F.floor(place).cast("int").alias("i"), (place - F.floor(place)).alias("part")),
               lambda x: F.get(x["values"], x["i"]) * (1 - x["part"])
               + F.get(x["values"], F.least(x["i"] + 1, F.lit(100))) * x["part"])


def group_limits(rated: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Per (language, source): the lowest and highest accepted value of each measure.

    Only documents that pass the base rules shape the limits.
    """
    sketches = (rated.where(~base_failed()).groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
                .agg(F.count(F.lit(1)).alias("n"),
                     *[F.kll_sketch_agg_double(measure).alias(name) for name, measure in measures().items()]))
    # The share of a sample below the true quartile varies by sqrt(1/4 * 3/4 / n).
    error = F.sqrt(F.lit(0.1875) / F.col("n"))
    sketches = sketches.withColumns({f"{name}_{side}": quantile(name, rank) for name in MEASURES
                                     for side, rank in (("low", 0.25 - error), ("high", 0.75 + error))})
    limits = []
    for name, least in MEASURES.items():
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        reach = SPREADS * F.greatest(high - low, F.lit(least))
        limits.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(name))
    return sketches.select("lang", "source", F.struct(*limits).alias("limits"))


def rate_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` without its text statistics recomputed: adds them, ``base_failed`` and ``kept``.

    Columns of these names are replaced.  The rated rows are staged once, so the texts are
    scanned a single time; select only the columns you need beforehand.
    """
    return judge(stage(with_text_stats(docs, text), "quality-rated"), lang, source)


def judge(rated: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Join rated documents with the limits of their group and add the verdicts."""
    limits = stage(group_limits(rated, lang, source), "quality-limits").select(
        F.col("lang").alias("__lang"), F.col("source").alias("__source"), F.col("limits").alias("__limits"))
    inside = F.lit(True)
    for name, measure in measures().items():
        inside &= F.coalesce(measure.between(F.col(f"__limits.{name}.low"), F.col(f"__limits.{name}.high")), F.lit(True))
    return (rated.join(limits, rated[lang].eqNullSafe(F.col("__lang")) & rated[source].eqNullSafe(F.col("__source")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & inside)
            .drop("__lang", "__source", "__limits"))
