"""Find personal data in texts: by fixed forms, and by the contexts that these forms stand in.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  They seed a
bootstrap: words next to known entities become patterns, patterns that mostly hold known
entities are trusted, and identifiers of other forms in trusted patterns are taken for personal
data too, which lets more patterns qualify.  All of it is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignflow.llm.quality import bind
from campaignflow.session import materialize

# Each kind's trigger (cheap test that a text can hold it) and form.  The forms are possessive and
# start at the start of a run or where the last match ended, so that long runs cost linear time.
FORMS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?+[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = [*FORMS, "identifier"]
# A word of at least eight characters with a digit, which may be an identifier of another form.
CANDIDATE = (r"[0-9]", r"(?<![A-Za-z0-9=_.-])(?=[A-Za-z=_-]{0,40}[0-9])[A-Za-z0-9=_.-]{8,}+")
SPANS = "array<struct<start: bigint, kind: int, end: bigint, value: string>>"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_support: int = 5, min_precision: float = 0.8) -> DataFrame:
    """Spans of personal data in every text.

    Returns the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (of the spans
    found by form) and ``spans``: ``kind:start:end`` by start, then kind, joined by commas, in code
    points with exclusive end.  Spans of kind ``identifier`` come from contexts: the word before or
    after holds at least ``min_support`` different known values, which are at least
    ``min_precision`` of all identifier-like values next to it.  The bootstrap ends when a round finds no new value.

    Every input row gives one row, repeated or null ids included; a null or empty text has no spans.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), text.alias("text")).select("id", "text", _base_spans(F.col("text")).alias("base"))
    found = materialize(found.select(
        F.monotonically_increasing_id().alias("row"), "id", "base",
        bind(F.col("base"), lambda base: _with_context(F.col("text"), F.concat(base, _candidates(F.col("text"), base)))).alias("slots")))

    slots = found.where("size(slots) > 0").select("row", F.explode("slots").alias("slot")).select("row", "slot.*")
    values = _trusted_values(slots, min_support, min_precision)
    extra = (slots.where(F.col("kind") == len(FORMS)).join(values, "value", "left_semi")
             .groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end", F.lit("").alias("value"))).alias("extra")))
    joined = found.join(extra, "row", "left")
    kinds = F.transform("base", lambda s: s["kind"])
    count = {kind: (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint") for k, kind in enumerate(FORMS)}
    return joined.select(
        F.col("id").alias(id_col), *(n.alias(f"n_{kind}") for kind, n in count.items()),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", F.coalesce("extra", F.array().cast(SPANS)))).alias("spans"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def _matches(text: Column, kind: int, trigger: str, form: str) -> Column:
    """All matches as spans.  What lies between matches gives their places."""
    values = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    lengths = F.zip_with(values, F.slice(F.split(text, form, -1), 1, F.size(values)),
                         lambda value, gap: F.struct(value.alias("value"), F.length(gap).cast("bigint").alias("gap")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + F.length(match["value"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans"))
    all_spans = F.aggregate(lengths, start, add, lambda done: done["spans"])
    return F.when(text.rlike(trigger), all_spans).otherwise(F.array().cast(SPANS))


def _base_spans(text: Column) -> Column:
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    valid = {
        "email": lambda value: F.lit(True),
        "ip": lambda value: value.rlike(rf"^{byte}(?:\.{byte}){{3}}$"),
        "card": lambda value: bind(F.reverse(F.regexp_replace(value, "[^0-9]", "")), _is_card),
        "phone": lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15),
    }
    def kept(k: int, kind: str) -> Column:
        return F.filter(_matches(text, k, *FORMS[kind]), lambda s: valid[kind](s["value"]))
    return F.concat(*(kept(k, kind) for k, kind in enumerate(FORMS)))


def _is_card(reversed_digits: Column) -> Column:
    """12 to 19 digits whose Luhn sum is divisible by ten."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(reversed_digits, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    n = F.length(reversed_digits)
    return F.when(n.between(12, 19), F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0).otherwise(False)


def _candidates(text: Column, base: Column) -> Column:
    """Identifier-like words that do not overlap a span found by form."""
    return F.filter(_matches(text, len(FORMS), *CANDIDATE), lambda s: ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))


def _with_context(text: Column, spans: Column) -> Column:
    """Add the words before and after each span, looked for within 40 characters."""
    def context(s: Column) -> Column:
        first = F.greatest(s["start"] - 40, F.lit(0)).cast("int")
        before = F.substring(text, first + 1, s["start"].cast("int") - first)
        after = F.substring(text, s["end"].cast("int") + 1, F.lit(40))
        return F.struct(s["start"], s["kind"], s["end"], s["value"],
                        F.lower(F.regexp_extract(before, r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)).alias("before"),
                        F.lower(F.regexp_extract(after, r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]+)", 1)).alias("after"))
    return F.transform(spans, context)


def _trusted_values(slots: DataFrame, min_support: int, min_precision: float) -> DataFrame:
    """Values of other forms that enough trusted patterns hold, found round by round."""
    edges = slots.select("value", (F.col("kind") < len(FORMS)).alias("seed"), F.explode(F.array(
        F.concat(F.lit("< "), "before"), F.concat(F.lit("> "), "after"))).alias("pattern")).where("length(pattern) > 2")
    edges = materialize(edges.groupBy("value", "pattern").agg(F.max("seed").alias("seed")))
    known = edges.where("seed").select("value").distinct()
    n_known = 0
    while True:
        marked = edges.join(known.withColumn("known", F.lit(1)), "value", "left")
        patterns = (marked.groupBy("pattern").agg(F.count("*").alias("n"), F.count("known").alias("n_known"))
                    .where((F.col("n_known") >= min_support) & (F.col("n_known") >= min_precision * F.col("n"))))
        # A value counts as found when trusted patterns are at least half of the patterns around it.
        scores = edges.join(patterns.select("pattern", F.lit(1).alias("good")), "pattern", "left").groupBy("value").agg(
            F.count("good").alias("good"), F.count("*").alias("n"), F.max("seed").alias("seed"))
        known = materialize(scores.where("seed or 2 * good >= n").select("value"))
        before, n_known = n_known, known.count()
        if n_known == before:  # what is known stays known, so equal numbers mean equal values
            return known
