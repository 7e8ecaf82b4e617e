"""Personal data in texts: what patterns find, and the terms that give it away.

Mail addresses, IP addresses, card and phone numbers are found by pattern. A term
beside such an item may identify it as surely as the item itself, if the corpus
shows the two together again and again. That is measured as information: an item
seen in n of N texts carries log(N / n), and a term reveals the share
``pmi(item, term) / log(N / n)`` of it. Terms above one threshold are generalised
to a class, terms above a second one are removed.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TERM_KINDS = ("generalised", "removed")

# Possessive runs, begun where a run begins, find the same matches as the plain
# patterns without trying every start inside a long run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_IN_RANGE = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|\z)){4}\z"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# The digits that every text with a card number, or with an IP address, has.
CARD_SIGN = r"[0-9](?:[ -]?[0-9]){12}"
IP_SIGN = r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"
# What stands between words, and between the fields of CSV, JSON and log lines.
BETWEEN = r"\s,;:=|\"<>(){}\[\]"
# A run without any of these, less the punctuation around it.
TERM = rf"[\p{{L}}\p{{N}}](?:[^{BETWEEN}]*[\p{{L}}\p{{N}}])?"

SPAN = "struct<start:int,end:int,value:string>"
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Disclosure:
    """When a term counts as revealing an item."""

    window_chars: int = 80      # how far around an item terms are looked at
    least_contexts: int = 3     # different texts in which the two are seen together
    generalise: float = 0.8     # revealed share of the item's information
    remove: float = 0.9
    term_chars: int = 64        # longer runs of letters are not terms


def found_spans(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
    """Valid matches of a pattern in order, with start and end in code points (end exclusive)."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        keep = part["value"].isNotNull() & (valid(part["value"]) if valid else F.lit(True))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.aggregate(parts, empty, add)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the number's check digit is right: every second digit from the right counts double."""
    digits = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, 1).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


# By kind: a sign that every text with such an item has, the pattern, and which matches are valid.
ITEMS: dict[str, tuple[str, str, Callable[[Column], Column] | None]] = {
    "email": ("@", EMAIL, None),
    "ip": (IP_SIGN, IP, lambda v: v.rlike(IP_IN_RANGE)),
    "card": (CARD_SIGN, CARD, _luhn),
    "phone": (r"\+[0-9]", PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
}


def has_sign(text: Column) -> Column:
    """Whether a text has the sign of any item. Most texts have none, and are read once for it instead of once for each kind."""
    return text.contains("@") | text.contains("+") | text.rlike(f"{CARD_SIGN}|{IP_SIGN}")


def base_spans(text: Column, signed: Column) -> dict[str, Column]:
    """Spans by kind; patterns run only over texts with their sign. ``signed`` is a column with ``has_sign(text)``."""
    none = F.array().cast(f"array<{SPAN}>")
    return {kind: F.when(signed & text.rlike(sign), found_spans(text, pattern, valid)).otherwise(none)
            for kind, (sign, pattern, valid) in ITEMS.items()}


def _with_open_text(texts: DataFrame) -> DataFrame:
    """Add ``open``: the text with a blank for every character of its items, so that terms end where items begin.

    ``signed`` tells whether the text has the sign of any item.
    """
    texts = texts.withColumn("signed", has_sign(F.col("text")))
    for at, (sign, pattern, valid) in enumerate(ITEMS.values()):
        text = F.col("open" if at else "text")

        def blanked(part: Column) -> Column:
            blank = F.repeat(F.lit(" "), F.length(part["value"]))
            value = F.when(valid(part["value"]), blank).otherwise(part["value"]) if valid else blank
            return F.concat(part["gap"], F.coalesce(value, F.lit("")))  # nothing follows the last gap

        parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
        texts = texts.withColumn("open", F.when(F.col("signed") & text.rlike(sign), F.array_join(F.transform(parts, blanked), "")).otherwise(text))
    return texts


def _written(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and its hash; the two name a row."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))


def mark_personal_data(documents: DataFrame, rule: Disclosure) -> DataFrame:
    """Base spans of every row, and the surroundings of its items, written to the shared folder."""
    rows = _with_open_text(_texts(documents)).withColumns(base_spans(F.col("text"), F.col("signed")))
    width = rule.window_chars + 1  # one more character shows whether the outermost term is whole

    def around(kind: str) -> Column:
        def one(s: Column) -> Column:
            left = F.greatest(s["start"] - width, F.lit(0))
            name = F.lower(s["value"]) if kind == "email" else F.regexp_replace(s["value"], "[^0-9.]", "")
            before = F.substring(F.col("open"), left + 1, s["start"] - left)
            after = F.substring(F.col("open"), s["end"] + 1, F.lit(width))
            whole_before = F.when(left > 0, F.regexp_replace(before, f"^[^{BETWEEN}]+", "")).otherwise(before)
            whole_after = F.when(F.length("open") > s["end"] + width, F.regexp_replace(after, f"[^{BETWEEN}]+$", "")).otherwise(after)
            return F.struct(F.concat(F.lit(f"{kind}:"), name).alias("item"), F.concat_ws(" ", whole_before, whole_after).alias("near"))
        return F.transform(kind, one)

    bare = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS]
    return rows.select("doc_id", "text_hash", *bare, F.concat(*map(around, KINDS)).alias("items")).checkpoint()


def _terms(text: Column, rule: Disclosure) -> Column:
    """The different terms of a text without items, in lower case."""
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))
    return F.filter(words, lambda w: F.length(w).between(3, rule.term_chars) & w.rlike(r"\p{L}") & ~w.contains("@"))


def _terms_near_items(marked: DataFrame, rule: Disclosure) -> DataFrame:
    """The terms beside each item (``text_hash``, ``item``, ``term``); what the window cuts is no term."""
    near = marked.select("text_hash", F.explode("items").alias("i"))
    return near.select("text_hash", "i.item", F.explode(_terms(F.col("i.near"), rule)).alias("term")).distinct()


def revealing_terms(documents: DataFrame, marked: DataFrame, near: DataFrame, rule: Disclosure) -> DataFrame:
    """Pairs of ``item`` and ``term`` where the term reveals at least the share ``generalise`` of the item.

    Everything is counted in different texts, so copies of a text weigh nothing on
    either side. Terms that are too common beside the items alone are settled before
    the corpus is counted.
    """
    different = F.countDistinct("text_hash")
    texts = marked.agg(different).first()[0]

    def revealed(term_texts: str) -> Column:
        spread = F.greatest(F.col(term_texts) / F.col("together"), F.lit(1.0))
        return F.when(F.col("item_texts") < texts, 1 - F.log(spread) / F.log(F.lit(float(texts)) / F.col("item_texts")))

    items = marked.select("text_hash", F.explode("items.item").alias("item")).groupBy("item").agg(different.alias("item_texts"))
    at_least = near.groupBy("term").agg(different.alias("at_least"))
    pairs = (near.groupBy("item", "term").agg(different.alias("together")).where(F.col("together") >= rule.least_contexts)
             .join(items, "item").join(at_least, "term").where(revealed("at_least") >= rule.generalise)
             .select("item", "term", "together", "item_texts").checkpoint())
    terms = pairs.select("term").distinct()
    words = _with_open_text(_texts(documents)).select("text_hash", F.explode(_terms(F.col("open"), rule)).alias("term"))
    if pairs.count() <= BROADCAST_ROWS:  # terms have a bounded length, so this bounds the bytes too
        counts = words.join(F.broadcast(terms), "term", "left_semi").groupBy("term").agg(different.alias("term_texts"))
    else:
        counts = words.groupBy("term").agg(different.alias("term_texts")).join(terms, "term", "left_semi")
    return (pairs.join(counts, "term").select("item", "term", revealed("term_texts").alias("revealed"))
            .where(F.col("revealed") >= rule.generalise))


def _few(rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` where they are few; else both sides of a join are shuffled."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS // 10 else rows


def terms_of_signed_texts(documents: DataFrame, rule: Disclosure) -> DataFrame:
    """The terms (``doc_id``, ``text_hash``, ``term``) of all texts that may hold an item.

    Texts are told apart by their signs: a condition on ``open`` would be moved below the steps
    that make it, and repeat their patterns many times.
    """
    return (_with_open_text(_texts(documents).where(has_sign(F.col("text"))))
            .select("doc_id", "text_hash", F.explode(_terms(F.col("open"), rule)).alias("term")))


def _term_spans(documents: DataFrame, marked: DataFrame, rule: Disclosure) -> DataFrame:
    """By row (``doc_id``, ``text_hash``): spans of the terms to generalise and to remove.

    A term that reveals an item is hidden wherever it stands in a text with that item.
    """
    near = _terms_near_items(marked, rule).checkpoint()
    revealing = revealing_terms(documents, marked, near, rule).checkpoint()
    items = marked.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.explode(F.array_distinct("items.item")).alias("_item"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash"))
    held = (terms_of_signed_texts(documents, rule).join(_few(revealing), "term")
            .join(items, same & (F.col("item") == F.col("_item")), "left_semi")
            .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
            .agg(F.collect_set("term").alias("hidden"), F.collect_set(F.when(F.col("revealed") >= rule.remove, F.col("term"))).alias("removed"))
            .checkpoint())
    texts = _with_open_text(_texts(documents).join(_few(held), same))
    spans = found_spans(F.col("open"), TERM, lambda v: F.array_contains("hidden", F.lower(v)))

    def named(s: Column) -> Column:
        kind = F.when(F.array_contains("removed", F.lower(s["value"])), "removed").otherwise("generalised")
        label = F.when(s["value"].rlike("[0-9]"), "[CODE]").when(s["value"].rlike(r"^\p{Lu}"), "[NAME]").otherwise("[TERM]")
        return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), label.alias("label"))

    return (texts.select("doc_id", "text_hash", F.sort_array(F.transform(spans, named)).alias("terms"))
            .dropDuplicates(["doc_id", "text_hash"]))


def find_personal_data(documents: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Spans of personal data in every row of ``documents`` (``doc_id``, ``text``; null text: empty).

    Returns ``doc_id``, an array of ``start`` and ``end`` for each of ``email``, ``ip``,
    ``card`` and ``phone``, and ``terms``, an array of ``kind`` (generalised or removed),
    ``start``, ``end`` and ``label``. Repeated rows give repeated results; other
    columns are ignored, and rows with a null ``doc_id`` are kept.
    """
    marked = mark_personal_data(documents, rule)
    terms = _term_spans(documents, marked, rule).withColumnsRenamed({"doc_id": "term_doc", "text_hash": "term_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("term_doc")) & (F.col("text_hash") == F.col("term_hash"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,label:string>>")
    return marked.join(terms, same, "left").select("doc_id", *KINDS, F.coalesce("terms", none).alias("terms"))


def span_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base spans, and all spans in writing (``kind:start:end``)."""
    base = F.concat(*[_written(k, F.col(k)) for k in KINDS])
    terms = F.transform("terms", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, terms), ",").alias("spans"))


def sanitise(documents: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Return ``documents`` with personal data replaced by its kind in ``text``, and revealing terms too.

    Overlapping spans are replaced as one, under the name of the first. Removed terms
    leave nothing behind. Null texts stay null; all other columns and rows stay as they are.
    """
    marked = mark_personal_data(documents, rule)
    terms = _term_spans(documents, marked, rule).checkpoint()
    own = {"_doc": F.col("doc_id"), "_hash": F.col("text_hash"), "_terms": F.col("terms")}
    terms = _few(terms.select(*[c.alias(k) for k, c in own.items()]))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))

    def labelled(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     F.lit(f"[{kind.upper()}]").alias("label")))

    base = [labelled(kind, spans) for kind, spans in base_spans(F.col("text"), F.col("_signed")).items()]
    hidden = F.transform("_terms", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                      F.when(s["kind"] == "removed", "").otherwise(s["label"]).alias("label")))
    hidden = F.coalesce(hidden, F.array().cast("array<struct<start:int,end:int,label:string>>"))

    def put(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["done"], gap, span["label"])).otherwise(state["done"]).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    rewritten = F.aggregate("_spans", start, put, lambda s: F.concat(s["done"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return (documents.join(terms, same, "left").withColumn("_signed", has_sign(F.col("text")))
            .withColumn("_spans", F.sort_array(F.concat(*base, hidden)))
            .withColumn("text", F.when(F.size("_spans") > 0, rewritten).otherwise(F.col("text")))
            .drop("_doc", "_hash", "_terms", "_signed", "_spans"))
