"""Quality rules for documents, with divergence from the corpus's own languages.

Besides counting rules, a document's distribution over character classes and
over common function words is compared with that of each language by
Jensen-Shannon distance. Text whose characters are spread unlike those of any
language, such as capitals or symbols throughout, is rejected. Everything is
Spark SQL expressions; texts are read once, and later steps work on counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from attemptflow.llm.pseudonyms import let
from attemptflow.llm.staging import staged

BLANK = r"[\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LANGUAGE_SHARE = 0.01   # a language with this share of documents is a reference for all
MIN_LANGUAGE_DOCUMENTS = 10  # a rarer one with so many is a reference for its own documents
MIN_CHARACTERS = 200        # below, character classes aren't compared
MIN_COMMON_WORDS = 100      # below, in words, common words aren't compared
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.35

# The most frequent function words of each language; ones that languages share appear once.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for",           # English
    "der", "die", "und", "den", "von", "zu", "das", "mit",         # German
    "de", "la", "le", "et", "les", "des", "un", "une",             # French
    "que", "el", "en", "y", "los", "se", "del", "las",             # Spanish
)
# Character classes that are taken out of a text in turn; the rest is a class too.
CLASSES = ("[a-z]+", r"[\x20\x09-\x0D]+", r"[^\x00-\x7F]+", "[A-Z]+", "[0-9]+", r"[.,;:!?'\"()-]+")


def text_words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK + "+"), "")


def _class_counts(text: Column) -> Column:
    """Characters of each class, the rest last."""
    def taken(rest: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return F.array(F.length(rest))
        return let(F.regexp_replace(rest, classes[0], ""), lambda left: F.concat(
            F.array(F.length(rest) - F.length(left)), taken(left, classes[1:])))

    return taken(text, CLASSES)


def _word_counts(words: Column) -> Column:
    """How often each common word occurs, and the other words last."""
    common = F.filter(F.transform(words, F.lower), lambda w: w.isin(*COMMON_WORDS))
    return let(common, lambda found: F.concat(
        F.array(*(F.size(found) - F.size(F.array_remove(found, w)) for w in COMMON_WORDS)),
        F.array(F.size(words) - F.size(found))))


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words that lie in a ``width``-word window which occurs at least twice in the text."""
    def windows(all_words: Column) -> Column:
        n = F.size(all_words)
        parts = F.arrays_zip(*(F.slice(all_words, k + 1, F.greatest(n - width + 1, F.lit(0))).alias(f"w{k}")
                               for k in range(width)))
        return F.transform(parts, lambda p: F.xxhash64(*(p[f"w{k}"] for k in range(width))))

    # Sorted by hash, equal windows are neighbours; their places, sorted, tell how far each one reaches.
    def places(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return let(placed, lambda all_placed: F.sort_array(F.transform(F.filter(
            all_placed, lambda p, i: (F.get(all_placed, i - 1)["hash"] == p["hash"])
            | (F.get(all_placed, i + 1)["hash"] == p["hash"])), lambda p: p["place"])))

    def covered(found: Column) -> Column:
        return F.aggregate(F.transform(found, lambda place, i: F.least(
            F.lit(width), F.get(found, i + 1) - place)), F.lit(0).cast("long"), lambda total, n: total + n)

    def total(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(places(hashes), covered))

    return F.when(F.size(words) > width, let(windows(words), total)).otherwise(F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts that the rules need, one row per document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"), _word_counts(words).alias("words"))

    return docs.select(
        "doc_id", F.col("lang").cast("string").alias("lang"), let(text_words(text), counts).alias("own"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(text).cast("long").alias("n_dup_lines"), _class_counts(text).alias("classes")).select(
        "doc_id", "lang", "own.*", "n_symbols", "n_dup_lines", "classes")


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; all 0 where the sum is."""
    return let(F.aggregate(counts, F.lit(0).cast("long"), lambda total, n: total + n),
               lambda total: F.transform(counts, lambda n: n / F.greatest(total, F.lit(1))))


def divergence(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance between two distributions, from 0 to 1."""
    def term(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
                + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0))

    parts = F.zip_with(own, reference, term)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)) / 2)


def language_references(counts: DataFrame) -> tuple[list[dict[str, list[float]]], DataFrame]:
    """Mean character and word distributions of the corpus and its languages.

    The list holds those of the whole corpus and of each common language; at most
    ``1 / MIN_LANGUAGE_SHARE`` languages are common, so it is small. The table
    has a row for every language with a reference: ``reference_lang``, and
    ``own_classes`` and ``own_words``, which are null where the list has them.
    Documents that the counting rules reject don't count.
    """
    sizes = {"classes": len(CLASSES) + 1, "words": len(COMMON_WORDS) + 1}
    means = [F.array(*(F.avg(F.col(name)[i]) for i in range(n))).alias(name) for name, n in sizes.items()]
    sound = counts.where(~F.col("base_failed")).select(
        "lang", shares(F.col("classes")).alias("classes"), shares(F.col("words")).alias("words"))
    rows = staged(sound.rollup("lang").agg(F.count("*").alias("n"), F.grouping("lang").alias("whole"), *means),
                  "language-references")
    whole = rows.where("whole = 1").first()
    common = F.col("n") >= MIN_LANGUAGE_SHARE * (whole.n if whole else 0)
    listed = rows.where(common).orderBy("whole", "lang").collect()
    table = rows.where("whole = 0").where(common | (F.col("n") >= MIN_LANGUAGE_DOCUMENTS)).select(
        F.col("lang").alias("reference_lang"), F.lit(True).alias("has_reference"),
        *(F.when(~common, F.col(name)).alias(f"own_{name}") for name in sizes))
    return [{name: row[name] for name in sizes} for row in listed if row.n], table


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and a verdict for every document.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored. A
    document fails the counting rules with fewer than ``MIN_WORDS`` words or
    more than ``MAX_REPEATED_PERCENT`` of its words in repeated three-word
    windows. One that passes is rejected when it is long enough to compare and
    further than ``MAX_CLASS_DISTANCE`` in its characters or
    ``MAX_WORD_DISTANCE`` in its common words from its own language and from
    every common one, as ``lang`` may be wrong for single documents. A language
    with too few documents for a reference says nothing about how its text
    should look, so only the counting rules apply to it. Null ``lang`` is
    treated as a language of its own.
    Null text has no words. Returns ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept``, and ``class_distance`` and ``word_distance`` to the nearest reference.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = staged(text_counts(docs).withColumn("base_failed", failed), "text-counts")
    references, table = language_references(counts)

    def nearest(name: str) -> Column:
        if not references:
            return F.lit(0.0)
        rare = F.col(f"own_{name}")
        return let(shares(F.col(name)), lambda own: F.array_min(F.array(
            *(divergence(own, F.array(*map(F.lit, reference[name]))) for reference in references),
            F.when(rare.isNotNull(), divergence(own, rare)))))

    judged = (counts.join(table, F.col("lang").eqNullSafe(F.col("reference_lang")), "left")
              .withColumn("class_distance", nearest("classes")).withColumn("word_distance", nearest("words")))
    characters = F.aggregate("classes", F.lit(0), lambda total, n: total + n)
    strange = ((characters >= MIN_CHARACTERS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
               | (F.col("n_words") >= MIN_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    strange &= F.coalesce("has_reference", F.lit(False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~strange).alias("kept"),
                         "class_distance", "word_distance")
