"""Find documents that hold benchmark questions, also with other numbers, names and units filled in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.text import settled, text_key, words

WINDOW = 5
UNITS = (
    "km kg cm mm mg ml kwh mph kmh lbs "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles inch inches feet yards "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degrees"
).split()
# Letters of scripts that put no spaces between words: Thai and Lao, Burmese, Khmer, kana, Chinese characters.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# Benchmark windows up to this many rows (about 64 MB) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def plain_text(text: Column) -> Column:
    """``text`` without punctuation, letter case kept; in scripts written without spaces every character is a word."""
    letters = F.regexp_replace(text, r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")
    return F.regexp_replace(letters, f"([{UNSPACED}])", " $1 ")


def slot_type(word: Column, lowered: Column) -> Column:
    """The hash of the placeholder a word stands for: number, unit or name (holds an upper-case letter); null for other words."""
    number, unit, name = (F.xxhash64(F.lit(f"<{kind}>")) for kind in ("number", "unit", "name"))
    return F.when((word >= "0") & (word < ":"), number).when(lowered != word, F.when(lowered.isin(UNITS), unit).otherwise(name)).when(lowered.isin(UNITS), unit)


def template(rows: DataFrame, few_slots: bool = True) -> DataFrame:
    """``rows`` with the ``words`` of their text, hashes of these in lower case in ``plain``, their ``types``, and of every slot or other word its first word in ``starts`` and a hash in ``h``.

    Neighbouring words of one type are one slot, so a value may have any number of words.
    Unless ``few_slots``, a text with fewer than five slots and other words, or fewer than half as many as words, has no slots but only
    lower-case words: a title in capitals would be a single name.
    """
    text = plain_text(F.col("text"))
    split = rows.withColumns({"words": words(text), "lowered": words(F.lower(text))})
    typed = split.withColumns(
        {
            "types": F.transform("words", lambda w, i: slot_type(w, F.get("lowered", i))),
            "plain": F.transform("lowered", lambda w: F.xxhash64(w)),
        }
    )
    first = F.transform("types", lambda t, i: F.when(t.isNull() | ~t.eqNullSafe(F.get("types", i - 1)), i))
    starts = typed.withColumn("starts", F.filter(first, lambda i: i.isNotNull()))
    if not few_slots:
        untyped = F.size("starts") < F.greatest(F.lit(WINDOW), F.size("words") / 2)
        starts = starts.withColumns(
            {
                "types": F.when(untyped, F.transform("words", lambda w: F.lit(None).cast("long"))).otherwise(F.col("types")),
                "starts": F.when(untyped, F.transform("words", lambda w, i: i)).otherwise(F.col("starts")),
            }
        )
    return starts.drop("lowered").withColumn("h", F.transform("starts", lambda i: F.coalesce(F.get("types", i), F.get("plain", i))))


def template_windows(templates: DataFrame, key: list[str]) -> DataFrame:
    """One row per window of five slots or other words: ``key``, ``at`` (its first word) and the hash ``w``.

    Where a window of five words holds a value, there is also a row for the words themselves in lower case.
    Places without a window have a hash of 0.  They are numbered through, slots first, and looked up one by one,
    because Spark compiles that but not functions of whole arrays.
    """
    used = dict.fromkeys([*key, "starts", "types", "plain", "h"])
    n_slots, n_places = F.size("h"), F.size("h") + F.size("plain")
    placed = templates.select(*used, F.explode(F.sequence(F.lit(0), F.greatest(n_places - 1, F.lit(0)))).alias("place"))
    word = F.col("place") - n_slots

    def window(array: str, i: Column) -> Column:
        return F.xxhash64(*[F.get(array, i + k) for k in range(WINDOW)])

    holds_value = F.coalesce(*[F.get("types", word + k) for k in range(WINDOW)]).isNotNull()
    w = (
        F.when(F.col("place") <= n_slots - WINDOW, window("h", F.col("place")))
        .when((word >= 0) & (word <= F.size("plain") - WINDOW) & holds_value, window("plain", word))
        .otherwise(F.lit(0))
    )
    return placed.select(*key, F.coalesce(F.when(word < 0, F.get("starts", F.col("place"))), word).alias("at"), w.alias("w"))


def covered_windows(places: Column) -> Column:
    """How many windows have all their words in the matched ones, which start at ``places`` (sorted)."""
    following = F.slice(places, 2, F.greatest(F.size(places), F.lit(1)))
    steps = F.zip_with(places, following, lambda a, b: F.when(b - a <= WINDOW, b - a).otherwise(1))
    return F.aggregate(steps, F.lit(0), lambda n, x: n + x)


def value_pairs(asked: Column, given: Column) -> Column:
    """The values that differ or agree between two slots: word by word, or what is left without common words at the ends."""
    both = F.concat_ws("\n", F.array_join(asked, " "), F.array_join(given, " "))
    apart = r"^((?:.* )?)(.+?)((?: .*)?)\n\1(.+?)\3$"
    return F.when(
        F.size(asked) == F.size(given), F.zip_with(asked, given, lambda a, b: F.struct(a.alias("asked"), b.alias("given")))
    ).otherwise(F.array(F.struct(F.regexp_extract(both, apart, 2).alias("asked"), F.regexp_extract(both, apart, 4).alias("given"))))


def edge_pairs(asked: Column, given: Column, first: Column, last: Column) -> Column:
    """:func:`value_pairs`, but at the item's ends a slot of the document may run on into the text around the item.

    There, what is longer than the item's value counts as that value if it is found in its place.  If the outermost words differ too, it is bound to no other slot.
    """
    own = F.when(first, F.slice(given, -F.size(asked), F.size(asked))).otherwise(F.slice(given, 1, F.size(asked)))

    def outer(words: Column) -> Column:
        return F.when(first, F.get(words, F.lit(0))).otherwise(F.element_at(words, -1))

    free = F.array(F.struct(F.concat(F.lit("\n"), F.array_join(asked, " ")).alias("asked"), F.array_join(given, " ").alias("given")))
    return (
        F.when(~(first | last) | (F.size(given) <= F.size(asked)), value_pairs(asked, given))
        .when(own == asked, value_pairs(asked, asked))
        .when((F.size(asked) > 1) & (outer(asked) == outer(given)), value_pairs(asked, given))
        .otherwise(free)
    )


def slot_words(side: str, slot: Column) -> Column:
    """The words of a slot in lower case."""
    start, end = F.get(f"{side}.starts", slot), F.coalesce(F.get(f"{side}.starts", slot + 1), F.size(f"{side}.words"))
    return F.transform(F.slice(f"{side}.words", start + 1, end - start), F.lower)


def contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_share: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Both texts become templates: numbers, names and units of any number of words give way to typed
    placeholders, other words stay.  Windows of five are joined by hash, and
    so are windows of the plain words in lower case, which finds copies in another letter case.
    Matches count together if their alignments differ by less than the item's length, so words may be put in between.
    A pair counts if at least ``min_share`` of the item's windows lie in matched
    ones, and if the slots agree: wherever the item repeats a
    value, the document repeats the value it has in its place.

    Returns ``doc_id``, ``text_key`` (tells texts under one id apart),
    ``item_id``, ``share`` of windows matched at the best place and
    ``verbatim`` (all slot values are the item's own but for letter case); one row per pair.  Items of few slots are compared by
    their lower-case words alone.  Items and documents of fewer than five words, and null texts, match nothing.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    given = given.withColumn("text_key", text_key(F.col("text")))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).distinct()
    items = template(items.withColumn("item_key", text_key(F.col("text"))), few_slots=False)
    n_windows = (F.size("h") - (WINDOW - 1)).alias("n_windows")
    item = ["item_id", "item_key", "n_windows", "n_words"]
    asked = template_windows(items.select("*", n_windows, F.size("words").alias("n_words")), [*item, "starts"])
    asked = asked.select(*item, "w", F.col("at").alias("item_at"), (F.array_position("starts", F.col("at")) - 1).cast("int").alias("place"))
    asked = asked.where("w <> 0 and place >= 0 and place < n_windows")
    if asked.count() <= BROADCAST_ROWS:
        asked = F.broadcast(asked)

    matches = template_windows(template(given), ["doc_id", "text_key"]).join(asked, "w")
    pair = ["doc_id", "text_key", *item]
    aligned = matches.groupBy(*pair, (F.col("at") - F.col("item_at")).alias("shift")).agg(F.collect_set("place").alias("places"))
    # Two rows of ranges, each as long as the item and one set off by half of it: alignments up to half an item apart share one.
    ranges = F.array(F.floor(F.col("shift") / F.col("n_words")) * 2, F.floor(F.col("shift") / F.col("n_words") + 0.5) * 2 + 1)
    found = (
        aligned.withColumn("range", F.explode(ranges))
        .groupBy(*pair, "range")
        .agg(F.sort_array(F.collect_list(F.struct(F.size("places").alias("n"), "shift", "places")), asc=False).alias("alignments"))
        .withColumn("matched", F.sort_array(F.array_distinct(F.flatten("alignments.places"))))
        .withColumn("share", covered_windows(F.col("matched")) / F.col("n_windows"))
        .where(F.col("share") >= min_share)
    )
    # Only documents with such a place are split again, to compare the words in the slots.
    split = F.struct("words", "types", "starts", "h")
    held = (
        found.alias("f")
        .join(given.alias("d"), F.col("f.doc_id").eqNullSafe(F.col("d.doc_id")) & (F.col("f.text_key") == F.col("d.text_key")))
        .select("f.*", "text")
    )
    side_by_side = (
        template(held)
        .select("doc_id", "text_key", "item_id", "item_key", "share", "matched", "alignments", split.alias("d"))
        .alias("f")
        .join(
            items.select("item_id", "item_key", split.alias("i")).alias("a"),
            F.col("f.item_id").eqNullSafe(F.col("a.item_id")) & (F.col("f.item_key") == F.col("a.item_key")),
        )
        .select("f.*", "i")
    )

    def window_pairs(place: Column) -> Column:
        """Values of the slots in a matched window, at the alignment that most windows share."""
        shift = F.get(F.filter("alignments", lambda x: F.array_contains(x["places"], place)), F.lit(0))["shift"]
        at = (F.array_position("d.starts", (F.get("i.starts", place) + shift).cast("int")) - 1).cast("int")
        same = (at >= 0) & (F.slice("i.h", place + 1, WINDOW) == F.slice("d.h", F.greatest(at, F.lit(0)) + 1, WINDOW))
        slots = F.filter(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: same & F.get("i.types", F.get("i.starts", place + k)).isNotNull())

        def pairs(k: Column) -> Column:
            first, last = place + k == 0, place + k == F.size("i.h") - 1
            return edge_pairs(slot_words("i", place + k), slot_words("d", at + k), first, last)

        return F.flatten(F.transform(slots, pairs))

    slots = F.array_distinct(F.flatten(F.transform("matched", window_pairs)))
    checked = settled(side_by_side.select("doc_id", "text_key", "item_id", "share", slots.alias("slots")))
    return (
        checked.where(F.size(F.array_distinct("slots.asked")) == F.size("slots"))
        .groupBy("doc_id", "text_key", "item_id")
        .agg(
            F.max("share").alias("share"),
            F.max(F.forall("slots", lambda p: p["asked"] == p["given"])).alias("verbatim"),
        )
    )
