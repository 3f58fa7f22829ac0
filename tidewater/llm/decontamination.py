"""Benchmark questions in training documents, also with other numbers, names or units.

Texts become templates: lower-cased words, with typed placeholders for numbers,
for capitalised words inside a sentence, and for units behind a number. (Words
all in capitals are ordinary ones, so texts in capitals match too.) Windows of WINDOW template tokens are hashed, and documents' windows are joined with the
benchmark's. Where an item lines up with a document, each value in its matched
windows must stand for one value there, and the other way round ("3 apples and 3
more" fits "5 apples and 5 more", not "5 apples and 6 more").

A capitalised word that begins a sentence can be a name or an ordinary word, so
windows with such words are matched in both readings. Values are checked without
the name readings and with them, and either can hold.

Windows of which less than half are plain words say too little as templates, and
so do items of less than SHORTEST tokens. These are matched with their own values
only. Items shorter than a window are one window of their length, so an item of
one word is in every document with that word.

An item is in a document if consistent places hold at least `share` of its
template windows, or of all its windows. Null texts have no tokens. Rows equal in
key count once. Without documents or items the result is empty. All steps are
DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.scratch import written

WINDOW = 8
SHORTEST = 4
# Benchmark windows (of about 30 bytes) are sent to all executors up to this many, and joined by shuffle beyond.
BROADCAST_WINDOWS = 1_000_000

NUMBER = r"\p{N}+(?:[.,:]\p{N}+)*"
LETTERS = r"[\p{L}\p{M}]+"
# Placeholders are control characters, which texts don't use otherwise.
NUMBER_SIGN, NAME_SIGN, UNIT_SIGN = SIGNS = ("\x01", "\x02", "\x03")
# Stands before words that may be names, in tokens with values only.
START_SIGN = "\x04"
# A name follows a word, a number or a comma; one more blank may stand behind a number.
# (Looking back from behind the capital letter is much faster.)
NAME = r"\p{Lu}(?<=[\p{L}\p{N},;:\x01] {1,2}\p{Lu})\p{Ll}[\p{L}\p{M}]*"
# Any other capitalised word begins a sentence, a quotation or the like.
START = r"\p{Lu}(?<![\p{L}\p{M}\x02]\p{Lu})\p{Ll}[\p{L}\p{M}]*"
UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres mg g kg t oz lb lbs grams kilograms pounds tons "
    "ml l liters litres gallons s min h seconds minutes hours days weeks months years euros dollars cents percent degrees"
).split()
UNIT = rf"((?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{M}}])"


def template_tokens(text: Column, starts_are_names: bool = False) -> Column:
    """Lower-cased words and placeholders, in order."""
    numbers = F.regexp_replace(text, NUMBER, f" {NUMBER_SIGN} ")
    names = F.regexp_replace(numbers, NAME, f" {NAME_SIGN} ")
    units = F.regexp_replace(names, f"{NUMBER_SIGN} {{1,2}}{UNIT}", f"{NUMBER_SIGN} {UNIT_SIGN} ")
    if starts_are_names:
        units = F.regexp_replace(units, START, NAME_SIGN)
    return F.array_remove(F.split(F.lower(units), r"[^\p{L}\p{M}\x01-\x03]+"), "")


def valued_tokens(text: Column) -> Column:
    """The same tokens, with the values behind the placeholders and words as written."""
    numbers = F.regexp_replace(text, NUMBER, f" {NUMBER_SIGN}$0 ")
    names = F.regexp_replace(numbers, NAME, f" {NAME_SIGN}$0 ")
    units = F.regexp_replace(names, f"({NUMBER_SIGN}{NUMBER}) {{1,2}}{UNIT}", f"$1 {UNIT_SIGN}$2 ")
    starts = F.regexp_replace(units, START.replace(r"\x02", r"\x02\x03"), f"{START_SIGN}$0")
    return F.regexp_extract_all(starts, F.lit(rf"(\x01{NUMBER}|[\x02-\x04]?{LETTERS})"), 1)


def plain_tokens(text: Column) -> Column:
    """The same tokens, lower-cased and without placeholders."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({NUMBER}|{LETTERS})"), 1)


def token_windows(rows: DataFrame, length: int) -> DataFrame:
    """(id, at, window) of all runs of `length` tokens: place and hash. rows: id and tokens."""
    names = [f"token_{i}" for i in range(length)]
    # Shifted copies side by side give one row per token with those behind it, in compiled code.
    shifted = [F.slice("tokens", i + 1, F.size("tokens")).alias(name) for i, name in enumerate(names)]
    places = F.sequence(F.lit(0), F.size("tokens") - 1).alias("at")
    # The outer form keeps the optimizer from computing the tokens once more to filter out empty lists.
    runs = rows.select("id", F.inline_outer(F.arrays_zip(places, *shifted))).where(F.col(names[-1]).isNotNull())
    return runs.select("id", "at", F.xxhash64(*names).alias("window"))


def readings(run: Column) -> Column:
    """All lists of template tokens that a list of tokens with values can stand for; the first has no sentence start as a name."""
    def forms(token: Column) -> Column:
        sign = F.substring(token, 1, 1)
        word = F.lower(F.regexp_replace(token, f"^{START_SIGN}", ""))
        return F.when(sign.isin(*SIGNS), F.array(sign)).when(sign == START_SIGN, F.array(word, F.lit(NAME_SIGN))).otherwise(F.array(word))

    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(run, none, lambda known, token: F.flatten(F.transform(forms(token), lambda form: F.transform(known, lambda k: F.concat(k, F.array(form))))))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(window, length, as_name, exact, item_id, item_at, n_templates, n_windows) of every window, in all readings. items: item_id and values.

    as_name: whether a sentence start is read as a name; exact: whether the window
    says too little as a template and stands for its own values.
    """
    parts = []
    for n in range(1, WINDOW + 1):
        own = items.where(F.least(F.size("values"), F.lit(WINDOW)) == n)
        runs = own.select("item_id", F.explode(F.sequence(F.lit(0), F.size("values") - n)).alias("item_at"), "values")
        run = F.slice("values", F.col("item_at") + 1, n)
        own_values = F.transform(run, lambda t: F.lower(F.ltrim(t, F.lit("".join(SIGNS) + START_SIGN))))
        read = runs.select("item_id", "item_at", own_values.alias("own_values"), F.posexplode(readings(run)).alias("reading", "tokens"))
        too_general = F.lit(n < SHORTEST) | (2 * F.size(F.filter("tokens", lambda t: ~t.isin(*SIGNS))) < n)
        usable = read.withColumn("exact", too_general).where("NOT exact OR reading = 0")
        tokens = F.when(F.col("exact"), F.col("own_values")).otherwise(F.col("tokens"))
        parts.append(usable.select("item_id", "item_at", F.xxhash64(*(tokens[i] for i in range(n))).alias("window"), F.lit(n).alias("length"), (F.col("reading") > 0).alias("as_name"), "exact"))
    usable = reduce(DataFrame.unionByName, parts)
    counts = usable.groupBy("item_id").agg(F.count_distinct(F.when(~F.col("exact"), F.col("item_at"))).alias("n_templates"), F.count_distinct("item_at").alias("n_windows"))
    return usable.join(counts, "item_id")


def consistent(item: str, text: str, at: Column, names: bool) -> Column:
    """Whether two aligned token lists map placeholder values in the item's windows that start at `at` one to one.

    names: whether sentence starts are read as names.
    """
    def kind(token: Column) -> Column:
        sign = F.substring(token, 1, 1)
        return F.when(sign == START_SIGN, NAME_SIGN).otherwise(sign) if names else sign

    inside = F.transform(item, lambda t, i: kind(t).isin(*SIGNS) & F.exists(at, lambda a: (a <= i) & (i < a + WINDOW)))
    both = F.filter(F.arrays_zip(F.col(item).alias("x"), F.col(text).alias("y"), inside.alias("inside")), lambda p: p["inside"] & (kind(p["x"]) == kind(p["y"])))
    both = F.transform(both, lambda p: F.struct(F.ltrim(p["x"], F.lit("\x02\x04")).alias("x"), F.ltrim(p["y"], F.lit("\x02\x04")).alias("y")))
    pairs = F.size(F.array_distinct(both))
    return (pairs == F.size(F.array_distinct(F.transform(both, lambda p: p["x"])))) & (pairs == F.size(F.array_distinct(F.transform(both, lambda p: p["y"]))))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.5, key: str = "doc_id", text: str = "text",
                         item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, coverage (share of the item's windows)."""
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = benchmark.select(F.col(item_key).alias("item_id"), F.col(item_text).cast("string").alias("item_text")).dropDuplicates(["item_id"])
    items = written(items.select("item_id", valued_tokens(F.col("item_text")).alias("values")), "items")
    known = written(benchmark_windows(items), "item-windows")
    lengths = sorted(tuple(r) for r in known.select("exact", "length").distinct().collect())  # at most 2 * WINDOW values
    if known.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)

    runs = []
    for exact, n in lengths or [(False, WINDOW)]:
        for as_name in (False,) if exact else (False, True):
            tokens = plain_tokens(F.col("text")) if exact else template_tokens(F.col("text"), as_name)
            windows = token_windows(docs.select(F.col("doc_id").alias("id"), tokens.alias("tokens")), n)
            runs.append(windows.select(F.col("id").alias("doc_id"), F.col("at").alias("doc_at"), "window", F.lit(as_name).alias("doc_as_name")))
    met = reduce(DataFrame.unionByName, runs).join(known, "window")
    counts = ["n_templates", "n_windows"]
    template = F.when(~F.col("exact"), F.col("item_at"))
    places = written(met.groupBy("doc_id", "item_id", *counts, (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.when(~F.col("as_name") & ~F.col("doc_as_name"), template)).alias("plain_at"), F.collect_set(template).alias("at"),
        F.collect_set(F.when(F.col("exact"), F.col("item_at"))).alias("exact_at")), "item-places")

    # Values are compared for templates of items that have any; only then texts are read again.
    valued = items.select("item_id", "values", F.exists("values", lambda t: t.rlike("^[\\x01-\\x04]")).alias("has_values"))
    lined_up = places.join(valued, "item_id")
    open_ = lined_up.where("has_values AND size(at) > 0")
    ids = open_.select("doc_id").distinct()
    texts = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_WINDOWS else ids, "doc_id", "left_semi")
    # Items that begin before the text are lined up with nothing there.
    before = F.array_repeat(F.lit(""), F.greatest(-F.col("shift"), F.lit(0)))
    theirs = F.concat(before, F.slice("text_values", F.greatest(F.col("shift"), F.lit(0)) + 1, F.size("values")))
    aligned = open_.join(texts.select("doc_id", valued_tokens(F.col("text")).alias("text_values")), "doc_id").select(
        "doc_id", "item_id", *counts, "plain_at", "at", F.col("values").alias("own"), F.slice(theirs, 1, F.size("values")).alias("theirs"))
    checked = aligned.select("doc_id", "item_id", *counts, F.when(consistent("own", "theirs", F.col("at"), names=True), F.col("at"))
                             .when(consistent("own", "theirs", F.col("plain_at"), names=False), F.col("plain_at")).alias("at"))
    none = F.array().cast("array<int>")
    sure = lined_up.select("doc_id", "item_id", *counts, F.when(F.col("has_values"), none).otherwise(F.col("at")).alias("at"), "exact_at").where("size(at) + size(exact_at) > 0")
    kept = sure.unionByName(checked.where("at IS NOT NULL").withColumn("exact_at", none))
    n_found = lambda at: F.size(F.array_distinct(F.flatten(F.collect_list(at))))
    covered = kept.groupBy("doc_id", "item_id", *counts).agg(n_found("at").alias("n_found"), n_found("exact_at").alias("n_exact"))
    coverage = F.greatest(F.try_divide("n_found", "n_templates"), (F.col("n_found") + F.col("n_exact")) / F.col("n_windows"))
    return covered.where(coverage >= share).select("doc_id", "item_id", coverage.alias("coverage"))
