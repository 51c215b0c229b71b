"""Rule-based document quality: a table of thresholds compiled into one Spark projection.

``measure`` adds the statistics that the rules use, ``verdict`` turns a table of
:class:`Rule` rows into one boolean expression over them.  Everything is built-in
Spark SQL, evaluated row by row without a shuffle, so the cost follows the text size.

Stop words are listed for English, German, French and Spanish.  Documents marked as being in another
language need none; those without a language are judged by the lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import WORD
from marketlake.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is for with that on as at by from "
    "der die das und den von mit ist nicht ein dem des zu "
    "le la les des et de un une du que qui dans pour "
    "el los las y en una por con para del se su"
).split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class Rule:
    """Keep a document only if ``low <= numerator / denominator <= high`` (a bound may be None).

    ``denominator`` None compares the plain value.  A ratio whose denominator is 0 counts as 0.  With
    ``languages``, documents whose column ``lang`` names another language pass.
    """

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None
    languages: tuple[str, ...] = ()

    def passes(self) -> Column:
        value = F.col(self.numerator).cast("double")
        if self.denominator:
            value = F.when(F.col(self.denominator) > 0, value / F.col(self.denominator)).otherwise(0.0)
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        if self.languages:
            code = F.lower(F.regexp_extract("lang", "^[A-Za-z]+", 0))  # en of en-US
            ok = ok | F.coalesce(~code.isin("", "und", *self.languages), F.lit(False))
        return ok


# What every kept document satisfies, whatever the other thresholds are.
BASE_RULES = (
    Rule("long enough", "n_words", low=50),
    Rule("few repeated passages", "n_repeat_words", "n_words", high=0.5),
)

RULES = (
    Rule("word length", "word_chars", "n_words", low=2, high=15),
    Rule("few symbols", "n_symbols", "n_words", high=0.4),
    Rule("has stop words", "n_stop_words", low=2, languages=STOP_WORD_LANGUAGES),
    Rule("few repeated lines", "n_dup_lines", "n_lines", high=0.5),
)

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
)


def _repeat_words() -> Column:
    """Words inside three-word windows that occur at least twice, from ``_grams`` (one hash per window).

    The window hashes are sorted with their position packed into the low bits, so equal windows
    become neighbours after one primitive sort; full hashes are then compared, and the flagged
    positions are merged into a count of covered words.
    """
    return F.expr(
        """
        aggregate(
          transform(_flagged, (p, i) -> least(3, coalesce(get(_flagged, i + 1) - p, 3))),
          0L, (total, covered) -> total + covered)
        """
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics in ``MEASURES`` (long) to every row; a null text measures as an empty one.

    Extra columns stay as they are, except that a column named like a measure is replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in MEASURES]
    body = F.coalesce(docs[text], F.lit(""))
    words = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("_row"),
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
    )
    grams = words.select(
        "_row",
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_intersect("_words", F.array(*[F.lit(w) for w in STOP_WORDS]))).cast("long").alias("n_stop_words"),
        F.expr(
            """
            CASE WHEN size(_words) < 3 THEN array()
            ELSE transform(sequence(0, size(_words) - 3),
                           i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)))
            END
            """
        ).alias("_grams"),
    )
    base = [c for c in grams.columns if c != "_grams"]
    packed = grams.select(
        *base,
        "_grams",
        F.expr("cast(ceil(log2(size(_grams) + 1)) AS int)").alias("_bits"),
        (F.size(F.array_distinct("_grams")) < F.size("_grams")).alias("_repeats"),
    ).select(
        *base,
        "_grams",
        "_bits",
        F.expr(
            """
            CASE WHEN _repeats THEN sort_array(
              transform(_grams, (g, i) -> shiftleft(shiftright(g, _bits), _bits) | cast(i AS bigint)))
            END
            """
        ).alias("_sorted"),
    )
    positions = packed.select(
        *base,
        "_grams",
        F.expr("transform(_sorted, x -> cast(x & (shiftleft(1L, _bits) - 1) AS int))").alias("_at"),
    )
    flagged = positions.select(
        *base,
        F.expr(
            """
            sort_array(filter(_at, (p, i) ->
              coalesce(get(_grams, p) = get(_grams, get(_at, i + 1)), false)
              OR (i > 0 AND get(_grams, p) = get(_grams, get(_at, i - 1)))))
            """
        ).alias("_flagged"),
    )
    return flagged.select(
        *[F.col("_row")[c].alias(c) for c in kept],
        *[
            (F.coalesce(_repeat_words(), F.lit(0)).cast("long") if m == "n_repeat_words" else F.col(m)).alias(m)
            for m in MEASURES
        ],
    )


def verdict(rules: tuple[Rule, ...]) -> Column:
    """One boolean expression: every rule of the table holds."""
    return reduce(lambda a, b: a & b, (rule.passes() for rule in rules))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns only.

    Null and empty texts have no words and fail the length rule; repeated rows are judged alike.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("_doc")
    lang = docs["lang"] if "lang" in docs.columns else F.lit(None).cast("string").alias("lang")
    measured = measure(docs.select(row, docs["text"], lang)).select("_doc", verdict(rules).alias("_good"))
    # A filter would be pushed below the measures and repeat them for each mention, so rejected rows explode to nothing.
    return measured.select(F.explode(F.when(F.col("_good"), F.array("_doc"))).alias("_doc")).select("_doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document of ``<root>/documents.parquet``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return (
        measure(docs)
        .withColumn("base_failed", ~verdict(BASE_RULES))
        .withColumn("kept", ~F.col("base_failed") & verdict(RULES))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "n_stop_words", "n_lines",
        )
    )
