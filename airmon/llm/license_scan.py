"""Detection of licence notices in documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmon.llm.license_texts import license_texts

#: Templates of more word pairs are told apart from other texts by length, not by words.
LONG_PAIRS = 400


def normal_words(text: Column) -> Column:
    """The lower-case letter and digit runs of a text."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words, by their 64-bit hashes."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def cue_words(templates: list[list[str]], ratio: float) -> list[str]:
    """Words of which every passage similar to a template holds one.

    Such a passage has at least the share ``ratio`` of the template's pairs, so it cannot
    lack all pairs with a cue once the others are fewer.  Long words come first, as they
    are rare elsewhere.
    """
    cues: list[str] = []
    for pairs in sorted(templates, key=len):
        left = [p for p in pairs if not any(c in p for c in cues)]
        while left and len(left) >= len(pairs) * ratio:
            count = Counter(w for p in left for w in p.split(" "))
            cues.append(max(count, key=lambda w: (min(len(w), 7), count[w], w)))
            left = [p for p in left if cues[-1] not in p]
    return cues


def computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with one more column; exploding an array of one element makes Spark compute it once per row."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def passages(lines: Column, worded: Column, text: Column) -> Column:
    """The lines, the paragraphs of several lines and the whole text, each with its first line."""
    single = F.transform(lines, lambda line, i: F.struct(i.cast("int").alias("line"), line.alias("passage")))
    last = F.size(lines) - 1
    places = F.sequence(F.lit(0), last)
    has = lambda i: F.coalesce(F.get(worded, i), F.lit(False))
    starts = F.filter(places, lambda i: has(i) & ~has(i - 1))
    ends = F.filter(places, lambda i: has(i) & ~has(i + 1))
    spans = F.filter(F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                     lambda s: (s["b"] > s["a"]) & (s["b"] - s["a"] < last))
    several = F.transform(spans, lambda s: F.struct(
        s["a"].alias("line"), F.array_join(F.slice(lines, s["a"] + 1, s["b"] - s["a"] + 1), "\n").alias("passage")))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), text.alias("passage")))
    return F.when(last > 0, F.concat(single, several, whole)).otherwise(single)


def license_notices(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None,
                    min_dice: float = 0.8) -> DataFrame:
    """Find the lines, paragraphs and whole texts that state a licence.

    A passage is compared with the templates, one or several texts by licence, by the Dice
    coefficient ``2 * common / (a + b)`` of their sets of word pairs, after lower-casing and
    dropping punctuation.  A passage whose size or words rule out ``min_dice`` for a template
    is not compared with it.  The best template counts; of equally good ones, the first name.
    A paragraph is a run of lines with letters or digits.  A notice that is only a part of
    a line or paragraph, or spread over several paragraphs of a longer text, is found if
    that line or one of those paragraphs is similar to a template by itself.

    Returns ``doc_id, line (0-based, the first of a paragraph; null for a whole text of
    several lines), license, dice``.  Null and empty texts, passages of one word and an
    empty table have no notices; repeated rows give repeated results.  Templates are a
    short list, held in the query itself.
    """
    ratio = min_dice / (2 - min_dice)
    texts = sorted({(name, text) for name, own in (templates or license_texts()).items()
                    for text in ([own] if isinstance(own, str) else own)})
    words = F.transform(F.array(*(F.lit(text) for _, text in texts)), normal_words)
    found = docs.sparkSession.range(1).select(words.alias("words")).select("words", F.transform("words", bigrams).alias("sets")).first()
    known = sorted({(name, tuple(pairs)) for (name, _), pairs in zip(texts, found["sets"]) if pairs})
    sizes = [len(pairs) for _, pairs in known]
    low, high = min(sizes) * ratio, max(sizes) / ratio
    spelled = [sorted({f"{a} {b}" for a, b in zip(own, own[1:])}) for own in found["words"]]
    cues = cue_words([pairs for pairs in spelled if 0 < len(pairs) <= LONG_PAIRS], ratio)
    long = min((n for n in sizes if n > LONG_PAIRS), default=None)

    def possible(text: Column) -> Column:
        # So many different pairs need one word more, each of a letter and a separator.
        found = F.lit(False) if long is None else F.char_length(text) > 2 * long * ratio
        for cue in cues:
            found = found | F.contains(text, F.lit(cue))
        return found

    found = computed(docs.select("doc_id", "text"), "lower", F.lower(F.coalesce("text", F.lit("")))).drop("text")
    found = computed(found.where(possible(F.col("lower"))), "lines", F.split("lower", "\n"))
    found = computed(found, "worded", F.transform("lines", lambda line: line.rlike(r"[\p{L}\p{N}]")))
    found = found.select("doc_id", F.inline(passages(F.col("lines"), F.col("worded"), F.col("lower"))))
    found = computed(found.where(possible(F.col("passage"))), "pairs", bigrams(normal_words(F.col("passage"))))

    def dice(template: Column) -> Column:
        size, other = F.size("pairs"), F.size(template["pairs"])
        common = F.size(F.array_intersect("pairs", template["pairs"]))
        fits = size.between(other * ratio, other / ratio)
        return F.struct(F.when(fits, 2 * common / (size + other)).otherwise(0.0).alias("dice"),
                        template["license"].alias("license"))

    def best_of(templates: list[tuple[str, tuple[int, ...]]]) -> Column:
        listed = F.array(*(F.struct(F.lit(name).alias("license"),
                                    F.split(F.lit(",".join(map(str, pairs))), ",").cast("array<bigint>").alias("pairs"))
                           for name, pairs in templates))
        return F.reduce(F.transform(listed, dice), F.struct(F.lit(0.0).alias("dice"), F.lit("").alias("license")),
                        lambda a, b: F.when(b["dice"] > a["dice"], b).otherwise(a))

    # Passages too long for the many short templates are compared with the few long ones alone.
    short = [n for n in sizes if n <= LONG_PAIRS]
    best = best_of(known)
    if short and long is not None:
        best = F.when(F.size("pairs") > max(short) / ratio, best_of([t for t in known if len(t[1]) > LONG_PAIRS])).otherwise(best)
    return (computed(found.where(F.size("pairs").between(low, high)), "best", best)
            .where(F.col("best.dice") >= min_dice).select("doc_id", "line", "best.license", "best.dice"))
