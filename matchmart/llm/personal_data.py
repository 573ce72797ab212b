"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Everything is built from SQL functions.  A pattern's matches and the text
between them are taken apart once, which gives every match its position in
characters.  Patterns are possessive and start only where a run starts, so a
very long run of letters or digits is read once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.tables import load


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _has_digits(low: int, high: int):
    return lambda text: F.length(_digits(text)).between(low, high)


def luhn(text: Column) -> Column:
    """Whether the digits in ``text`` pass the Luhn check."""
    backwards = F.filter(F.split(F.reverse(_digits(text)), ""), lambda digit: digit != "")
    values = F.transform(
        backwards,
        # Every second digit counts as the digit sum of its double.
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(F.translate(digit, "0123456789", "0246813579")).cast("int"),
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def mod_97(text: Column) -> Column:
    """Whether an international account number leaves remainder 1 when divided by 97."""
    plain = F.regexp_replace(text, "[^0-9A-Z]", "")
    turned = F.split(F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4)), "")
    values = F.transform(
        F.filter(turned, lambda sign: sign != ""),
        lambda sign: F.when(sign <= "9", F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55),
    )
    return F.aggregate(values, F.lit(0), lambda rest, value: (rest * F.when(value < 10, 10).otherwise(100) + value) % 97) == 1


def _address_parts(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a character class of which a text must hold a member, ``valid``
    confirms a match, ``score`` is a confirmed match's score and ``context``
    lists words that raise it by ``CONTEXT_BONUS`` when they stand shortly before.
    Matches of a ``certain`` kind are kept whatever their score.
    """

    name: str
    hint: str
    pattern: str
    valid: object
    score: float
    context: str
    certain: bool = True


#: Length of an international account number by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, countries in ACCOUNT_LENGTHS.items())

_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", "@", rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda x: F.lit(True), 0.9, "mail|contact"),
    Kind("ip", "[0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, 0.6, "ip|address|host|server"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", lambda x: _has_digits(12, 19)(x) & luhn(x), 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _has_digits(9, 15), 0.6, "phone|call|tel|mobile"),
    Kind("iban", "[0-9]", rf"(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])", mod_97, 0.8, "iban|account|bank", False),
    Kind("secret", "[0-9]", r"(?<![A-Za-z0-9])[A-Za-z0-9]{32,128}+(?![A-Za-z0-9])", lambda x: x.rlike("[0-9]"), 0.3, "token|secret|password|key", False),
)
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
#: Context words count in so many characters before a match, as far as no other match of the kind lies between.
CONTEXT_CHARS = 30
STRETCH = 100

_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,score:double>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _placed(parts: Column) -> Column:
    """Matches with their place: (start, match, before), from each match and the text between it and the one before.

    Lengths are added up within stretches of ``STRETCH`` matches, and then over
    the stretches, so that no long list is copied for every match.
    """

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        match = F.struct(start.alias("start"), part["match"].alias("match"), F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct((start + F.length(part["match"])).alias("at"), F.concat(done["matches"], F.array(match)).alias("matches"))

    def moved(stretch: Column, by: Column) -> Column:
        return F.transform(
            stretch["matches"],
            lambda x: F.struct((x["start"] + by).alias("start"), x["match"].alias("match"), x["before"].alias("before")),
        )

    def joined(stretches: Column) -> Column:
        ends = F.aggregate(stretches, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x["at"])))
        return F.flatten(F.zip_with(stretches, F.slice(ends, 1, F.size(stretches)), moved))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,match:string,before:string>>").alias("matches"))

    def stretches(own: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1)), F.lit(STRETCH))
        return F.transform(firsts, lambda i: F.aggregate(F.slice(own, i, STRETCH), nothing, place))

    return _let(parts, lambda own: _let(stretches(own), joined))


def _spans(kind_no: int, kind: Kind) -> Column:
    """Confirmed spans of one kind in the column ``text``."""
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = F.zip_with(F.split(text, kind.pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    placed = _placed(F.filter(parts, lambda part: part["match"].isNotNull()))

    def scored(span: Column) -> Column:
        near = F.lower(span["before"]).rlike(rf"\b(?:{kind.context})")
        return F.struct(
            span["start"].alias("start"),
            F.lit(kind_no).alias("kind_no"),
            (span["start"] + F.length(span["match"])).alias("end"),
            F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        )

    spans = F.transform(F.filter(placed, lambda span: kind.valid(span["match"])), scored)
    if not kind.certain:
        spans = F.filter(spans, lambda span: span["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.hint), spans).otherwise(F.array()).cast(_SPANS)


def with_personal_data(docs: DataFrame, into: str = "spans") -> DataFrame:
    """Add the array of spans, in order of start and kind, of every whole text.

    A span has start, kind_no, end (exclusive), kind and score; positions count
    characters.  A null or empty text has none.  All columns and rows of ``docs``
    stay; only a column named like ``into`` is replaced.
    """
    found = [F.coalesce(_spans(i, kind), F.array().cast(_SPANS)) for i, kind in enumerate(KINDS)]
    return docs.withColumn(into, F.array_sort(F.concat(*found)))


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; all else stays.

    Of overlapping spans the first names the kind, and all they cover goes.
    """
    text = F.col("text")
    rest = F.aggregate(
        "__spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda done, span: F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(
                span["start"] >= done["at"],
                F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )
            .otherwise(done["out"])
            .alias("out"),
        ),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    marked = with_personal_data(docs, "__spans")
    return marked.withColumn("text", F.when(F.size("__spans") > 0, rest).otherwise(text)).select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _is(*kinds: str):
    return lambda span: span["kind"].isin(*kinds)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a hash of the certain spans and a list of all spans for every document."""
    certain = [kind.name for kind in KINDS if kind.certain]
    spans = F.col("spans")
    return with_personal_data(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[F.size(F.filter(spans, _is(name))).cast("long").alias(f"n_{name}") for name in certain],
        F.sha2(_listed(F.filter(spans, _is(*certain))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def personal_data_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data_report(load(spark, tables_dir, "documents"))
