"""Benchmark questions in documents, also with other numbers, names and units.

A text becomes a template: numbers, names and units after a number are marked
as slots of their kind, punctuation and case go.  Every fourth of the different
five-word windows of a benchmark item is joined by hash with all windows of the
documents.  A document with four fifths of an item's windows lacks too few to
avoid these, so every such pair meets, however short the item is.  Each pair
that meets is then checked as a whole: enough of the item's windows must occur
in the document, and at one of the places where most of them meet its slots
must be filled consistently, one value of the item always standing for the same
value in the document.

Whether the capitalised first word of a sentence is a name cannot be seen from
its spelling.  So texts are read in two ways, with such words as names and as
plain words, and an item is found if it matches in either reading.

Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.session import saved
from matchmart.tables import load

WINDOW = 5
MIN_SIMILARITY = 0.8
#: Every so many of an item's windows are looked for.  With D windows, ceil(D / 4) are more than the D / 5 that may be missing.
STEP = 4
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hours minutes seconds days weeks months years "
    "percent euros dollars pounds eur usd gbp meters metres kilometers kilometres miles grams kilograms liters litres degrees"
).split()

#: Words that often begin a sentence and are no names.
SENTENCE_OPENERS = (
    "A An The This That These Those What Which Who Whose How When Where Why If In On At By For From To Of With As And But Or So "
    "Then There Here He She It They We You I His Her Its Their Our Your My Each Every Some All No Not Is Are Was Were Do Does Did "
    "Can Could Will Would Should After Before During While Find Let Suppose"
).split()

#: Control characters that mark a number, a name, a unit and what may be a name.
NUMBER, NAME, UNIT, FIRST = "\x01", "\x02", "\x03", "\x04"
_PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>…“”„«»¿¡"


def slotted_words(text: Column) -> Column:
    """The lower-cased words of a text, slot values with their kind's mark in front.

    A capitalised word within a sentence is a name; at the start of one it gets
    the mark ``FIRST`` unless it is one of ``SENTENCE_OPENERS``.
    """
    plain = F.translate(F.coalesce(text, F.lit("")), NUMBER + NAME + UNIT + FIRST, "")
    numbers = F.regexp_replace(plain, r"(?<![\p{L}0-9])(?=[0-9])", NUMBER)
    units = F.regexp_replace(numbers, rf"(?i)({NUMBER}[0-9.,:/]++\x20)(?=(?:{'|'.join(UNITS)})(?![\p{{L}}0-9]))", "$1" + UNIT)
    values = F.when(plain.rlike("[0-9]"), units).otherwise(plain)
    names = F.regexp_replace(values, r"(?<=[\p{Ll},;]\x20)(?=\p{Lu})", NAME)
    openers = "|".join(SENTENCE_OPENERS)
    firsts = F.regexp_replace(names, rf"(?=\p{{Lu}}\p{{Ll}})(?<![^\s\"'(\[“„«¿¡])(?!(?:{openers})(?!\p{{L}}))", FIRST)
    words = F.split(F.lower(F.translate(firsts, _PUNCTUATION, "")), r"[\x20\x09-\x0D]+")
    return F.filter(words, lambda word: word != "")


def reading(words: Column, named: bool) -> Column:
    """Slotted words with those marked ``FIRST`` as names or as plain words."""
    bare = lambda word: F.substr(word, F.lit(2))
    return F.transform(words, lambda word: F.when(_may_be_name(word), F.concat(F.lit(NAME), bare(word)) if named else bare(word)).otherwise(word))


def _may_be_name(word: Column) -> Column:
    return (word < "\x05") & (word >= FIRST)


def template(words: Column, named: bool = False) -> Column:
    """Slotted words in one of their readings with every value dropped, its mark alone staying."""
    first = lambda word: F.lit(NAME) if named else F.substr(word, F.lit(2))
    return F.transform(words, lambda word: F.when(word >= "\x05", word).when(word < FIRST, F.substring(word, 1, 1)).otherwise(first(word)))


def _once(value: Column, function) -> Column:
    """``function(value)`` with ``value`` computed once, also where lambdas in it use it again and again."""
    return F.get(F.transform(F.array(value), function), 0)


def _windows(words: Column, starts: Column | None = None) -> Column:
    """Hash of every window, or of those at ``starts``, with its position."""

    def hashed(words: Column) -> Column:
        every = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(F.array().cast("array<int>"))
        hash_at = lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))).alias("hash"), i.alias("at"))
        return F.transform(every if starts is None else starts, hash_at)

    return _once(words, hashed)


def _windows_of_both(words: Column) -> Column:
    """Windows of slotted words in their plain reading, and in the other one those that differ."""

    def hashed(words: Column) -> Column:
        firsts = F.array_compact(F.transform(words, lambda word, i: F.when(_may_be_name(word), i)))
        around = F.transform(firsts, lambda i: F.sequence(F.greatest(i - WINDOW + 1, F.lit(0)), F.least(i, F.size(words) - WINDOW)))
        starts = F.when(F.size(words) >= WINDOW, F.array_distinct(F.flatten(around))).otherwise(F.array().cast("array<int>"))
        return F.concat(_windows(template(words)), _windows(template(words, named=True), starts))

    return _once(words, hashed)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, similarity (share of the item's windows found in
    the document) and same_values (whether the slots hold the item's own
    values).  Null and empty texts and items of fewer than five words match
    nothing; repeated rows give one pair; other columns are ignored.
    """
    items = benchmark.select("item_id", slotted_words(F.col("text")).alias("words")).dropna().dropDuplicates(["item_id"])
    readings = (F.struct(F.lit(named).alias("named"), reading(F.col("words"), named).alias("item")) for named in (False, True))
    items = items.select("item_id", "words", F.inline(F.array(*readings))).where(~F.col("named") | F.exists("words", _may_be_name)).drop("words")
    items = items.withColumn("item_windows", _windows(template(F.col("item"))))
    items = saved(items.withColumn("wanted", F.array_distinct(F.transform("item_windows", lambda window: window["hash"]))), "benchmark-items")
    chosen = items.withColumn("chosen", F.filter("wanted", lambda _, i: i % STEP == 0))
    asked = chosen.select("item_id", "named", F.inline(F.filter("item_windows", lambda window: F.array_contains("chosen", window["hash"]))))
    asked = asked.withColumnRenamed("at", "item_at")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), slotted_words(F.col("text")).alias("words")).where("doc_id IS NOT NULL")
    seen = texts.select("doc_id", F.inline(_windows_of_both(F.col("words"))))
    met = (
        seen.join(saved(asked, "benchmark-windows"), "hash")
        .groupBy("doc_id", "item_id", "named", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("doc_id", "item_id", "named")
        .agg(F.collect_list(F.struct("n", "shift")).alias("met"), F.max("n").alias("most"))
        .select("doc_id", "item_id", "named", F.transform(F.filter("met", lambda x: x["n"] == F.col("most")), lambda x: x["shift"]).alias("shifts"))
    )
    pairs = saved(met, "benchmark-candidates")
    # The candidates' size is known here, so Spark broadcasts them only if they are few.
    both = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(pairs, "doc_id")
    both = both.select("doc_id", "item_id", "named", "shifts", slotted_words(F.col("text")).alias("words"))
    words = F.when(F.col("named"), reading(F.col("words"), True)).otherwise(reading(F.col("words"), False))
    both = both.withColumn("words", words).join(items, ["item_id", "named"])

    def slots(shift: Column) -> Column:
        """The item's slot values and those that face them in the document."""
        facing = F.transform("item", lambda value, i: F.struct(value.alias("item"), F.get(F.col("words"), i + shift).alias("doc")))
        return F.array_distinct(F.filter(facing, lambda x: (x["item"] < "\x04") & (F.substring(x["item"], 1, 1) == F.substring(x["doc"], 1, 1))))

    found = F.transform(_windows(template(F.col("words"))), lambda window: window["hash"])
    similar = both.withColumn("similarity", F.size(F.array_intersect("wanted", found)) / F.size("wanted")).where(F.col("similarity") >= MIN_SIMILARITY)
    places = similar.select("doc_id", "item_id", "similarity", F.transform("shifts", slots).alias("places"))
    consistent = F.filter("places", lambda x: F.size(x) == F.size(F.array_distinct(F.transform(x, lambda y: y["item"]))))
    return (
        places.withColumn("places", consistent)
        .where(F.size("places") > 0)
        .withColumn("same_values", F.exists("places", lambda x: F.forall(x, lambda y: y["item"] == y["doc"])))
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.bool_or("same_values").alias("same_values"))
    )


def benchmark_leaks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return benchmark_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
